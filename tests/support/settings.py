"""Spark config overrides that exercise large-table and non-UTC code paths on small test data."""

from learntrail.operators.joins import BROADCAST_BYTES_SETTING
from learntrail.operators.skew import MIN_BLOCK_ROWS_SETTING

# Force groups to be split into blocks and each task to process multiple Arrow batches.
TINY_BLOCKS = {
    MIN_BLOCK_ROWS_SETTING: "40",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}
NO_BROADCASTS = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# The UTC+05:45 offset shifts both hour and date boundaries.
NON_UTC_TIME_ZONE = {"spark.sql.session.timeZone": "Asia/Kathmandu"}
