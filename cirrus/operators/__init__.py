"""DataFrame-to-DataFrame operators: decode, ingest, snapshot, forecasts, statistics, crawl health."""
