"""Message log source and sink for Kafka or a Kafka-compatible service. Requires Spark's Kafka connector."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.functions.clock import from_instant

_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


@dataclass(frozen=True)
class KafkaLog:
    """Reads and writes a single Kafka topic. If ``username`` is set, the connection uses TLS and SASL PLAIN.

    A backlog is split into tasks of at most ``records_per_task`` records, regardless of partition count or skew.
    """

    servers: str
    topic: str
    username: str | None = None
    password: str = field(default="", repr=False)
    login_module: str = _PLAIN_LOGIN_MODULE
    records_per_task: int = 1_000_000

    def connection_options(self) -> dict[str, str]:
        """Return the connector options shared by reads and writes."""
        options = {"kafka.bootstrap.servers": self.servers}
        if self.username is not None:
            credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "PLAIN"
            options["kafka.sasl.jaas.config"] = (
                f"{self.login_module} required {credentials};"
            )
        return options

    def read_options(self) -> dict[str, str]:
        """Return options to read from the earliest offset, include headers and skip expired offsets."""
        return self.connection_options() | {
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            "maxRecordsPerPartition": str(self.records_per_task),
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream of log records."""
        return as_log_records(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def send(self, df: DataFrame) -> None:
        """Write ``key``, ``value`` and ``headers`` to the topic. Kafka partitions the records by key."""
        writer = df.select("key", "value", "headers").write.format("kafka")
        writer.options(topic=self.topic, **self.connection_options()).save()


def as_log_records(kafka_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Project Kafka connector rows to ``schemas.LOG_RECORDS``, passing through ``extra_cols``."""
    return kafka_df.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "topic",
        col("partition").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        from_instant("timestamp").alias("kafka_timestamp"),
        col("headers").cast("array<struct<header_key: string, header_value: binary>>"),
        *extra_cols,
    )


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
