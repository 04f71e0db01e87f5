"""Sources and sinks: the message topic (a broker or its Parquet archive), the keyed
table, landed text files and the external wide-column store."""
