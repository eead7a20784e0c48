"""Sources and sinks: table scans, text ID lists, bulk files, XML responses and the registry table."""
