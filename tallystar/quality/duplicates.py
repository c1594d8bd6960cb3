"""Duplicate customer detection and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.columns import all_not_null
from tallystar.functions.measures import line_revenue
from tallystar.functions.money import from_cents, total, total_cents
from tallystar.functions.text import ascii_lower
from tallystar.operators.components import connected_components
from tallystar.operators.joins import pair_join, splittable, spread
from tallystar.sources.extracts import read_table
from tallystar.workspace import materialize

MIN_NAME_LENGTH = 5
MIN_PHONE_DIGITS = 7


def _normalise_name(column_name: str) -> Column:
    """Lowercase ASCII letters and strip non-alphanumeric ASCII, leaving other characters as is."""
    return ascii_lower(F.regexp_replace(column_name, r"[\p{ASCII}&&[^\p{Alnum}]]+", ""))


def _build_blocking_keys(distinct_names: DataFrame) -> DataFrame:
    """Build two blocking keys per character, such that names one edit apart share a key.

    One key hashes the position and the name with that character deleted. The other hashes the
    position and the full name, to match a longer name with a deletion at that position. A name's
    hash is the XOR of its (character, position) hashes, so cumulative XORs produce all keys in
    time linear in the name's length.
    """
    # The trailing space adds a position to match a longer name with a character appended.
    characters = F.posexplode(F.split(F.concat("name", F.lit(" ")), "")).alias(
        "position", "letter"
    )
    char_hash = F.xxhash64("town", "letter", "position")
    shifted_hash = F.xxhash64("town", "letter", F.col("position") - 1)
    name_window = Window.partitionBy("spelling").orderBy("position")
    cumulative_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deletion_hash = (
        F.bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(
            F.bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(cumulative_window)
        )
        .bitwiseXOR(char_hash)
    )
    return (
        distinct_names.select("spelling", F.xxhash64("town").alias("town"), "name")
        .select("spelling", "town", characters)
        .withColumn(
            "rests", F.array(deletion_hash, F.bit_xor(char_hash).over(full_window))
        )
        .withColumn("rest", F.explode_outer("rests"))
        .select(
            "spelling", "position", F.xxhash64("position", "rest").alias("signature")
        )
    )


def find_similar_name_pairs(customers: DataFrame) -> DataFrame:
    """Return pairs of ids in the same city whose normalised names have edit distance 0 or 1.

    Only names that share a blocking key are compared, so cost scales with the number of characters
    and true matches rather than city size. Each candidate is verified against the names themselves.
    """
    customer_names = materialize(
        customers.where(all_not_null("customer_id", "customer_name", "city", "country"))
        .select(
            "customer_id",
            F.struct("city", "country").alias("town"),
            _normalise_name("customer_name").alias("name"),
        )
        .where(F.length("name") >= MIN_NAME_LENGTH)
        .distinct()
        .withColumn("spelling", F.unhex(F.md5(F.to_json(F.struct("town", "name")))))
    )
    distinct_names = customer_names.select("spelling", "town", "name").distinct()
    # Size estimates ignore the explode to two rows per character; the hint prevents a broadcast.
    blocking_keys = _build_blocking_keys(spread(distinct_names, "spelling")).hint(
        "merge"
    )
    other_keys = blocking_keys.withColumnRenamed("spelling", "other_spelling")
    fuzzy_pairs = blocking_keys.join(other_keys, ["signature", "position"]).where(
        "spelling < other_spelling"
    )
    duplicate_names = customer_names.groupBy("spelling").count().where("count > 1")
    exact_pairs = duplicate_names.select(
        "spelling", F.col("spelling").alias("other_spelling")
    )

    def remove_edited_char(name_column: str, other_column: str) -> Column:
        shortened = F.overlay(name_column, F.lit(""), F.col("position") + 1, 1)
        return F.when(
            F.length(name_column) >= F.length(other_column), shortened
        ).otherwise(F.col(name_column))

    edit_distance = F.when(F.col("name") == F.col("other_name"), 0).when(
        remove_edited_char("name", "other_name")
        == remove_edited_char("other_name", "name"),
        1,
    )
    id_columns = ("customer_id", "other_customer_id")
    candidates = fuzzy_pairs.unionByName(exact_pairs, allowMissingColumns=True).join(
        customer_names, "spelling"
    )
    other_customer_names = customer_names.toDF(
        *[f"other_{name}" for name in customer_names.columns]
    )
    return (
        pair_join(materialize(candidates), other_customer_names, ["other_spelling"])
        .where(
            (F.col("town") == F.col("other_town"))
            & (F.col(id_columns[0]) != F.col(id_columns[1]))
        )
        .groupBy(
            F.least(*id_columns).alias("customer_id_a"),
            F.greatest(*id_columns).alias("customer_id_b"),
        )
        .agg(F.min(edit_distance).alias("distance"))
        .where(all_not_null("distance"))
    )


def _build_contact_edges(customers: DataFrame) -> DataFrame:
    """Build one edge per id and contact, pointing to the lowest id with the same email or phone."""
    email = ascii_lower(F.trim("email"))
    phone_digits = F.regexp_replace("phone", "[^0-9]+", "")
    valid_contacts = F.array(
        F.when(F.col("email").contains("@"), email),
        F.when(
            (F.length(phone_digits) >= MIN_PHONE_DIGITS) & phone_digits.rlike("[1-9]"),
            phone_digits,
        ),
    )
    contacts = customers.select(
        "customer_id", F.explode(valid_contacts).alias("contact")
    )
    contacts = contacts.where(all_not_null("customer_id", "contact"))
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .where(F.col("first_id") != F.col("last_id"))
    )
    edges = contacts.join(splittable(shared_contacts, "contact"), "contact")
    return edges.select("customer_id", "first_id")


def resolve_customer_identities(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Assign each id to a firm: a connected component of ids linked by shared emails or phones.

    Placeholder contacts are ignored: emails without ``@``, and short or all-zero phone numbers.
    """
    components = connected_components(_build_contact_edges(customers)).toDF(
        "customer_id", "firm"
    )
    customer_revenue = sales.groupBy("customer_id").agg(
        total_cents(line_revenue()).alias("cents")
    )
    members = materialize(
        customers.select("customer_id")
        .where(all_not_null("customer_id"))
        .distinct()
        .join(components, "customer_id", "left")
        .join(customer_revenue, "customer_id", "left")
        .withColumn("firm", F.coalesce("firm", "customer_id"))
    )
    firm_totals = members.groupBy("firm").agg(
        F.min("customer_id").alias("master_id"),
        F.count("*").alias("member_count"),
        from_cents(total("cents")).alias("firm_revenue"),
    )
    member_ids = members.select("firm", "customer_id")
    return member_ids.join(splittable(firm_totals, "firm"), "firm").drop("firm")


def customer_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer ids in the same city with identical or near-identical names."""
    return find_similar_name_pairs(read_table(spark, data_dir, "raw_customers"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids into firms by shared contacts, with each firm's size and revenue."""
    customers = read_table(spark, data_dir, "raw_customers")
    return resolve_customer_identities(
        customers, read_table(spark, data_dir, "raw_sales")
    )
