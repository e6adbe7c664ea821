"""Bulk account changes: registrations, profile updates and balance changes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import blank_to_null, is_blank, parse_money, strip
from marketspark.operators.changes.common import first_failure, new_ids, requests, split
from marketspark.schema import MONEY, TABLES
from marketspark.sources.tables import Marketplace

ACCOUNT_COLUMNS = TABLES["accounts"].columns

# local@domain: no white space, one @, a dot inside the domain with text on both sides.
EMAIL_SHAPE = r"^[^\s@]+@[^\s@]+[.][^\s@]+$"


def register_users(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'register' requests: (new accounts, rejects).

    Names and password hash are required, the email must be well formed and
    unused by any account or by an earlier registration of the batch.  New
    accounts start with balance 0.00.
    """
    reqs = requests(m, "register") if reqs is None else reqs
    r = reqs.select(
        "seq", "op", "password_hash",
        strip("email").alias("_email"), strip("firstname").alias("_first"), strip("lastname").alias("_last"),
        blank_to_null("address").alias("_address"),
    )
    used = m.accounts.select(F.col("email").alias("_email")).distinct().withColumn("_used", F.lit(True))
    r = r.join(used, "_email", "left")
    judged = r.withColumn(
        "reason",
        first_failure(
            (is_blank("_first") | is_blank("_last") | is_blank("password_hash"), "missing_field"),
            (~F.coalesce(F.col("_email").rlike(EMAIL_SHAPE), F.lit(False)), "bad_email"),
            (F.col("_used").isNotNull(), "email_taken"),
        ),
    )
    passed, rejects = split(judged)
    first = passed.groupBy("_email").agg(F.min("seq").alias("_first_seq"))
    passed = passed.join(first, "_email")
    rejects = rejects.unionByName(
        passed.where(F.col("seq") != F.col("_first_seq")).select("seq", "op", F.lit("email_taken").alias("reason"))
    )
    created = passed.where(F.col("seq") == F.col("_first_seq")).select(
        "seq",
        F.col("_email").alias("email"),
        F.col("password_hash").alias("password"),
        F.col("_first").alias("firstname"),
        F.col("_last").alias("lastname"),
        F.col("_address").alias("address"),
        F.lit(0).cast(MONEY).alias("balance"),
    )
    created = new_ids(m.accounts, "id", created).select(*ACCOUNT_COLUMNS)
    return m.accounts.select(*ACCOUNT_COLUMNS).unionByName(created), rejects


def update_profiles(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'profile_update' requests: (new accounts, rejects).

    An email held by another account in the batch-start table stays taken;
    among the batch, the lowest seq wins an email.  The latest accepted
    request of an account wins.
    """
    reqs = requests(m, "profile_update") if reqs is None else reqs
    r = reqs.select(
        "seq", "op", F.col("actor_id").alias("id"),
        strip("email").alias("_email"), strip("firstname").alias("_first"), strip("lastname").alias("_last"),
        blank_to_null("address").alias("_address"),
    )
    known = m.accounts.select("id", F.lit(True).alias("_exists"))
    r = r.join(known, "id", "left")
    holders = m.accounts.select(F.col("email").alias("_email"), F.col("id").alias("_holder"))
    taken = (
        r.select("seq", "_email", "id").join(holders, "_email").where(F.col("_holder") != F.col("id"))
        .select("seq").distinct().withColumn("_taken", F.lit(True))
    )
    r = r.join(taken, "seq", "left")
    judged = r.withColumn(
        "reason",
        first_failure(
            (F.col("_exists").isNull(), "unknown_user"),
            (is_blank("_email") | is_blank("_first") | is_blank("_last"), "missing_field"),
            (F.col("_taken").isNotNull(), "email_taken"),
        ),
    )
    passed, rejects = split(judged)
    claims = passed.groupBy("_email").agg(F.min_by("id", "seq").alias("_claimant"))
    passed = passed.join(claims, "_email")
    lost = F.col("id") != F.col("_claimant")
    rejects = rejects.unionByName(passed.where(lost).select("seq", "op", F.lit("email_taken").alias("reason")))
    latest = passed.where(~lost).groupBy("id").agg(
        F.max_by(F.struct(F.col("_email").alias("email"), F.col("_first").alias("firstname"),
                          F.col("_last").alias("lastname"), F.col("_address").alias("address")), "seq").alias("_new")
    )
    edited = ["email", "firstname", "lastname", "address"]
    out = m.accounts.join(latest, "id", "left").select(
        "id",
        *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in edited],
        "password",
        "balance",
    )
    return out.select(*ACCOUNT_COLUMNS), rejects


BALANCE_TYPE = "decimal(38,2)"
MOST_MONEY = Decimal("9999999999.99")


def apply_balance_changes(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'balance' requests: (new accounts, rejects).

    Deposits add; a withdrawal above the balance just before it is refused, and
    so is a deposit that the column cannot hold.
    Whether a withdrawal succeeds depends on which earlier ones did, so each
    account's valid requests of the batch are folded in seq order with
    ``aggregate`` over a sorted array; memory is bounded by one account's
    requests in one batch.  A NULL balance counts as 0 and stays NULL when
    nothing is applied.
    """
    reqs = requests(m, "balance") if reqs is None else reqs
    exact = strip("amount").try_cast("decimal(38,10)")
    r = reqs.select("seq", "op", F.col("actor_id").alias("id"), "mode", exact.alias("_exact"),
                    parse_money("amount").alias("_amount"))
    known = m.accounts.select("id", F.lit(True).alias("_exists"))
    r = r.join(known, "id", "left")
    judged = r.withColumn(
        "reason",
        first_failure(
            (F.col("_exists").isNull(), "unknown_user"),
            (F.col("_exact").isNull() | (F.col("_exact") <= 0) | F.col("_amount").isNull(), "bad_amount"),
            (~F.coalesce(F.col("mode").isin("deposit", "withdraw"), F.lit(False)), "unknown_mode"),
        ),
    )
    passed, rejects = split(judged)
    steps = passed.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("seq", (F.col("mode") == "withdraw").alias("out"), "_amount")))
        .alias("_steps")
    )
    start = m.accounts.select("id", "balance")
    folded = steps.join(start, "id").withColumn(
        "_result",
        F.aggregate(
            "_steps",
            F.struct(
                F.coalesce("balance", F.lit(0)).cast(BALANCE_TYPE).alias("bal"),
                F.array().cast("array<bigint>").alias("refused"),
                F.lit(False).alias("applied"),
            ),
            lambda acc, x: F.when(
                F.when(x["out"], x["_amount"] > acc["bal"]).otherwise(acc["bal"] + x["_amount"] > F.lit(MOST_MONEY)),
                F.struct(acc["bal"].alias("bal"), F.array_append(acc["refused"], x["seq"]).alias("refused"),
                         acc["applied"].alias("applied")),
            ).otherwise(
                F.struct(
                    (acc["bal"] + F.when(x["out"], -x["_amount"]).otherwise(x["_amount"])).cast(BALANCE_TYPE)
                    .alias("bal"),
                    acc["refused"].alias("refused"),
                    F.lit(True).alias("applied"),
                )
            ),
        ),
    )
    refused = folded.select(F.explode("_result.refused").alias("seq")).join(
        passed.select("seq", "op"), "seq"
    ).select("seq", "op", F.lit("insufficient_balance").alias("reason"))
    final = folded.where("_result.applied").select("id", F.col("_result.bal").cast(MONEY).alias("_new_balance"))
    out = m.accounts.join(final, "id", "left").withColumn("balance", F.coalesce("_new_balance", "balance"))
    return out.select(*ACCOUNT_COLUMNS), rejects.unionByName(refused)
