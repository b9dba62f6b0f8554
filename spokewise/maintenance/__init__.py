"""Table maintenance: replay, compaction, retention and schema evolution."""
