"""Pseudonymize personal data with keyed, realistic surrogates, using only built-in Spark functions.

Each entity maps to one surrogate across the corpus regardless of formatting, so references to the same person or
number stay consistent. The surrogate is derived from an HMAC of the entity. It is regenerated if it collides with
a real entity in the corpus or with another entity's surrogate, so distinct entities remain distinct.
"""

import hashlib
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.corpus import bind
from flowsieve.llm.entities import (
    DETECTORS,
    MENTION,
    SHORT_NAME,
    WORD_END,
    WORD_START,
    KeyedRandom,
    dispatch_by_entity_type,
)
from flowsieve.operators.skew import salted_join
from flowsieve.sources.scratch import Workspace, new_folder

# Spark redacts a config value from its logs if the key contains "secret".
SECRET_CONFIG_KEY = "spark.flowsieve.surrogateSecret"

_ENTITY_COLUMNS = ["kind", "identity"]
_SURROGATE_COLUMNS = ["kind", "surrogate"]
_ATTEMPTS_PER_PASS = 4


def get_configured_key(spark: SparkSession) -> bytes | None:
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    return secret.encode() if secret else None


def pseudonymize(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace entity mentions in ``text`` with surrogates, adding their count (``n_replaced``) and types (``kinds``).

    All rows are preserved. Texts with no mentions, including null and empty ones, pass through unchanged without a
    shuffle. Only ``text`` is read, so ids may be null or duplicated. Existing ``n_replaced`` and ``kinds`` columns
    are overwritten.

    Keep ``key`` secret. If omitted, it is derived from all texts that contain a mention, so a run is reproducible,
    but only with access to the original data.
    """
    workspace = Workspace(new_folder(docs.sparkSession, "surrogates"))
    rows_df = docs.drop("n_replaced", "kinds").select(F.struct("*").alias("row"))
    text = F.col("row.text")
    has_mention = text.rlike(MENTION)
    affected_df = rows_df.where(has_mention).select(
        "row", F.inline(F.array(_parse_mentions(text)))
    )
    affected_df = workspace.store(
        affected_df.withColumn("serial", F.monotonically_increasing_id()), "affected"
    )

    parts_df = affected_df.select(
        "serial", F.posexplode("parts").alias("place", "part")
    ).select("serial", "place", "part.*")
    identity = dispatch_by_entity_type(
        F.col("kind"), lambda entity_type: entity_type.identity(F.col("written"))
    )
    mentions_df = workspace.store(
        parts_df.where(F.isnotnull("kind")).withColumn("identity", identity), "mentions"
    )
    surrogates_df = assign_surrogates(
        mentions_df.select(*_ENTITY_COLUMNS).distinct(),
        key or _derive_key_from_content(affected_df.select(text)),
    )

    formatted = dispatch_by_entity_type(
        F.col("kind"),
        lambda entity_type: entity_type.spell(F.col("written"), F.col("surrogate")),
    )
    replacements_df = (
        salted_join(mentions_df, surrogates_df, _ENTITY_COLUMNS)
        .groupBy("serial")
        .agg(
            F.collect_list(F.struct("place", formatted.alias("written"))).alias(
                "replacements"
            )
        )
    )
    changed_df = affected_df.join(replacements_df, "serial", "left").select(
        F.col("row")
        .withField("text", _reassemble_text(F.col("parts"), F.col("replacements")))
        .alias("row"),
        F.size(F.array_compact("parts.kind")).cast("long").alias("n_replaced"),
        F.sort_array(F.array_distinct(F.array_compact("parts.kind"))).alias("kinds"),
    )
    unchanged_df = rows_df.where(text.isNull() | ~has_mention).select(
        "row", F.lit(0), F.array().cast("array<string>")
    )
    return changed_df.union(unchanged_df).select("row.*", "n_replaced", "kinds")


def assign_surrogates(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``identity``) row a unique ``surrogate`` that matches no real identity.

    Each pass picks the first unused candidate for every pending entity. On a collision, the smallest identity wins.
    """
    workspace = Workspace(new_folder(entities_df.sparkSession, "surrogates"))
    pending_df = workspace.store(entities_df, "entities")
    reserved_df = pending_df.toDF(*_SURROGATE_COLUMNS)
    assigned_dfs = []
    digest = _hmac(key, F.concat_ws(" ", "kind", "attempt", "identity"))
    candidate = F.explode(F.transform(F.array(digest), _generate_surrogate))
    for first_attempt in count(0, _ATTEMPTS_PER_PASS):
        attempts_df = pending_df.withColumn(
            "attempt",
            F.explode(
                F.lit(list(range(first_attempt, first_attempt + _ATTEMPTS_PER_PASS)))
            ),
        )
        available_df = attempts_df.withColumn("surrogate", candidate).join(
            reserved_df, _SURROGATE_COLUMNS, "left_anti"
        )
        candidates_df = available_df.groupBy(*_ENTITY_COLUMNS).agg(
            F.min_by("surrogate", "attempt").alias("surrogate")
        )
        accepted_df = workspace.store(
            candidates_df.groupBy(*_SURROGATE_COLUMNS).agg(
                F.min("identity").alias("identity")
            ),
            f"won-{first_attempt}",
        )
        assigned_dfs.append(accepted_df)
        pending_df = workspace.store(
            pending_df.join(accepted_df, _ENTITY_COLUMNS, "left_anti"),
            f"pending-{first_attempt}",
        )
        if pending_df.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)
        reserved_df = reserved_df.union(accepted_df.select(*_SURROGATE_COLUMNS))


def _derive_key_from_content(texts_df: DataFrame) -> bytes:
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "text").cast("decimal(38)")) for seed in range(2)
    )
    return repr(tuple(texts_df.agg(*hash_sums).first())).encode()


def _generate_surrogate(digest: Column) -> Column:
    rng = KeyedRandom(digest, F.col("attempt"))
    return dispatch_by_entity_type(
        F.col("kind"),
        lambda entity_type: entity_type.look_alike(F.col("identity"), rng),
    )


def _hmac(key: bytes, message: Column) -> Column:
    """Return the HMAC-SHA256 of ``message`` as a hex string."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(value ^ pad for value in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _parse_mentions(text: Column) -> Column:
    """Split the text into ``parts``. If it contains person names, split again to also match their individual words."""

    def with_short_forms(parts: Column) -> Column:
        names = F.array_distinct(
            F.filter(parts, lambda part: part["kind"] == "name")["written"]
        )
        pattern = F.concat(
            F.lit(f"{MENTION}|{WORD_START}(?:"),
            F.concat_ws("|", names),
            F.lit(f"){WORD_END}"),
        )
        return F.when(F.size(names) > 0, _split_on_mentions(text, pattern)).otherwise(
            parts
        )

    return F.struct(
        bind(_split_on_mentions(text, F.lit(MENTION)), with_short_forms).alias("parts")
    )


def _split_on_mentions(text: Column, pattern: Column) -> Column:
    def wrap_plain_text(fragment: Column) -> Column:
        return F.array(
            F.struct(
                F.lit(None).cast("string").alias("kind"), fragment.alias("written")
            )
        )

    def build_parts(preceding_text: Column, mention: Column) -> Column:
        parse_results = (
            detector.dissect(mention) for detector in (*DETECTORS, SHORT_NAME)
        )
        return F.concat(
            wrap_plain_text(preceding_text),
            F.coalesce(*parse_results, wrap_plain_text(mention)),
        )

    return F.flatten(
        F.zip_with(
            F.split(text, pattern), F.regexp_extract_all(text, pattern, 0), build_parts
        )
    )


def _reassemble_text(parts: Column, replacements: Column) -> Column:
    def extract_plain_text(part: Column, index: Column) -> Column:
        return F.when(
            part["kind"].isNull(),
            F.struct(index.alias("place"), part["written"].alias("written")),
        )

    fragments = F.flatten(
        F.array_compact(
            F.array(
                F.array_compact(F.transform(parts, extract_plain_text)), replacements
            )
        )
    )
    return F.concat_ws("", F.sort_array(fragments)["written"])
