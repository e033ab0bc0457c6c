"""DataFrame -> DataFrame operators: candles, bars, ticks, news, ingestion."""
