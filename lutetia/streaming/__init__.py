"""Service telemetry: log parsing, windowed metrics, alert evaluation and streaming jobs."""
