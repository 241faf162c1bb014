"""Account version history and linked-account detection."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, translate, trim

from tickledger.models.silver import get_account_changes
from tickledger.operators.components import with_connected_components
from tickledger.operators.history import PartitionedHistory
from tickledger.operators.top_rows import first_per_key
from tickledger.sources.schemas import ARRIVAL_ORDER, DELETE
from tickledger.workspace import materialize

_TRACKED_COLUMNS = ("owner_name", "email", "balance")


def build_version_history(bronze_accounts_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account, with validity based on ingestion time.

    Redelivered messages are deduplicated, keeping the earliest ingested. A delete closes the
    current version without opening a new one.
    """
    dedup_keys = ["account_id", "_kafka_partition", "_kafka_offset"]
    changes_df = first_per_key(
        get_account_changes(bronze_accounts_df), dedup_keys, ["_ingested_at"]
    )
    state = struct((col("_cdc_op") != DELETE).alias("exists"), *_TRACKED_COLUMNS)
    states_df = changes_df.select("account_id", *ARRIVAL_ORDER, state.alias("state"))
    transitions = (
        PartitionedHistory.of(states_df, ["account_id"], ARRIVAL_ORDER)
        .previous("state_before", col("state"))
        .where(~col("state").eqNullSafe(col("state_before")))
        .following("valid_to", col("_ingested_at"))
        .running_sum("version_no", col("state.exists").cast("int"))
    )
    return transitions.rows.where(col("state.exists")).select(
        "account_id",
        "version_no",
        *(f"state.{name}" for name in _TRACKED_COLUMNS),
        col("_ingested_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def find_linked_accounts(bronze_accounts_df: DataFrame) -> DataFrame:
    """Group accounts linked directly or transitively by any current or past email address.

    Each account is linked only to the lowest account ID using the same email, so the number of
    edges is linear in the number of rows.
    """
    normalized_email = translate(
        trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    accounts_df = bronze_accounts_df.where(isnotnull("account_id"))
    account_emails_df = materialize(
        accounts_df.select("account_id", normalized_email.alias("email")).distinct()
    )
    non_empty_emails_df = account_emails_df.where(col("email") != "")
    shared_emails_df = (
        non_empty_emails_df.groupBy("email")
        .agg(F.min("account_id").alias("first_user"), count("*").alias("users"))
        .where(col("users") > 1)
    )
    edges_df = non_empty_emails_df.join(
        shared_emails_df.hint("rebalance"), "email"
    ).select("account_id", "first_user")
    return with_connected_components(
        account_emails_df.select("account_id").distinct(), edges_df, "group_id"
    )
