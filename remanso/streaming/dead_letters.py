"""Dead-letter storage for invalid queue messages, with rule-based repair and redrive."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructType

from remanso.operators.json_messages import repair_messages
from remanso.operators.ordering import get_top_n_per_group
from remanso.schemas import (
    DATE,
    ID,
    LAKE_SALE_SCHEMA,
    QUEUE_DELIVERY_SCHEMA,
    SALE_SCHEMA,
    TEXT,
    extend_schema,
    build_schema,
)
from remanso.sources.lake import Lake, with_partition_date

MESSAGE_ID = "mensagem_id"

_RECOVERED_SCHEMA = StructType(
    [
        *build_schema(mensagem_id=ID, tentativa=IntegerType()),
        *extend_schema(SALE_SCHEMA, repairs=TEXT, dt=DATE),
    ]
)


class DeadLetterStore:
    """A dead-letter dataset (`letters`), plus a ledger of ingested message ids (`landed`) hidden from its readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        message_schema: StructType = QUEUE_DELIVERY_SCHEMA,
    ):
        self.letters = Lake(
            spark,
            path,
            extend_schema(message_schema, reason=TEXT, bad_fields=TEXT, dt=DATE),
        )
        self.landed = Lake(
            spark, f"{path}/_ledger/landed", build_schema(mensagem_id=ID, dt=DATE)
        )
        self._recovered = Lake(spark, f"{path}/_ledger/recovered", _RECOVERED_SCHEMA)

    def redrive(self, lake: Lake) -> None:
        """Ingest, exactly once, each message not yet ingested that has a dead letter valid after `repair_messages`.

        The earliest valid delivery attempt is used. Recoveries are recorded before they are written to the lake,
        and every run first completes the writes of an interrupted run. The dead letters are not modified.
        """
        self._land_recorded(lake)
        processed_ids = (
            self.landed.read()
            .select(MESSAGE_ID)
            .union(self._recovered.read().select(MESSAGE_ID))
            .distinct()
        )
        repaired = repair_messages(
            self.letters.read().select(MESSAGE_ID, "tentativa", "corpo")
        )
        first_attempts = get_top_n_per_group(
            repaired, [MESSAGE_ID], ["tentativa", *SALE_SCHEMA.names], 1
        ).join(processed_ids, MESSAGE_ID, "anti")
        self._recovered.append_once(
            with_partition_date(first_attempts).select(*_RECOVERED_SCHEMA.names),
            f"redrive-{uuid.uuid4().hex}",
        )
        self._land_recorded(lake)

    def recovered(self) -> DataFrame:
        """Return each recovered message with the delivery attempt used, its sale, and the `repairs` applied."""
        return self._recovered.read()

    def _land_recorded(self, lake: Lake) -> None:
        for load in self._recovered.loads():
            if lake.has_load(load):
                lake.finish_load(load)
                continue
            self._recovered.finish_load(load)
            lake.append_once(
                self._recovered.read_load(load).select(*LAKE_SALE_SCHEMA.names), load
            )
