"""Sources (archive, histogram files, broker topic) and sinks (tables, exports)."""
