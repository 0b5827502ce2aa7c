"""Writers: folders of Parquet, JSON lines or text, Kafka and JDBC tables."""
