"""DataFrame-to-DataFrame operators: histograms, ingest, samples, windows, predictions, archive."""
