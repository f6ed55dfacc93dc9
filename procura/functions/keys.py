"""Record content hash, deduplication key and entity id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import CANONICAL_COLUMNS

# Field separator and NULL marker inside the hashed record text.
HASH_SEPARATOR = "\u001f"
HASH_NULL = "\u0000"

# Prefixes naming the evidence a deduplication key came from.
KEY_KINDS = ("phone", "email", "name_city_state", "name")


def record_hash(source_system: Column = None, canonical: list | None = None) -> Column:
    """Lower-case hex SHA-256 of the source and the 26 canonical texts."""
    source_system = F.col("source_system") if source_system is None else source_system
    canonical = [F.col(c) for c in CANONICAL_COLUMNS] if canonical is None else canonical
    parts = [F.coalesce(c.cast("string"), F.lit(HASH_NULL)) for c in [source_system, *canonical]]
    return _never_null(F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256))


def _never_null(digest: Column) -> Column:
    """A digest of non-NULL text is never NULL; saying so lets the optimizer
    skip inferred not-NULL filters (which would re-evaluate the digest early)."""
    return F.coalesce(digest, F.lit(""))


def phone_key(digits: Column, valid: Column) -> Column:
    return F.when(valid, F.concat(F.lit("phone:"), digits))


def email_key(cleaned: Column, valid: Column) -> Column:
    return F.when(valid, F.concat(F.lit("email:"), cleaned))


def name_city_state_key(mk: Column, city: Column, state: Column) -> Column:
    return F.when(
        mk.isNotNull() & city.isNotNull() & state.isNotNull(),
        F.concat_ws(":", F.lit("name_city_state"), mk, city, state),
    )


def name_key(mk: Column) -> Column:
    return F.when(mk.isNotNull(), F.concat(F.lit("name:"), mk))


def dedupe_key(phone_digits: Column, phone_valid: Column, email_clean: Column, email_valid: Column,
               mk: Column, city: Column, state: Column, content_hash: Column) -> Column:
    """The strongest available evidence, one key per record (not transitive)."""
    return F.coalesce(
        phone_key(phone_digits, phone_valid),
        email_key(email_clean, email_valid),
        name_city_state_key(mk, city, state),
        name_key(mk),
        content_hash,
    )


def entity_id(key: Column) -> Column:
    """Stable entity id: lower-case hex SHA-256 of the UTF-8 key."""
    return _never_null(F.sha2(key, 256))


def key_kind(key: Column) -> Column:
    """The evidence kind before the first colon, or hash for content-hash keys."""
    return F.when(F.instr(key, ":") > 0, F.substring_index(key, ":", 1)).otherwise(F.lit("hash"))
