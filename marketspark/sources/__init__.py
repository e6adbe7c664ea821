"""Sources and sinks: snapshot tables, raw CSV loads, JSON exports, snapshot writes."""
