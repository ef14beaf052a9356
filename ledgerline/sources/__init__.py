"""Sources and sinks: tables, topic-shaped records, JSON payloads and files."""
