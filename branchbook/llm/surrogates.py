"""Pseudonymize personal data with realistic keyed surrogates, using only built-in Spark functions.

An entity is identified only by an HMAC of its canonical form, and its surrogate is derived from that digest. All its
mentions therefore get the same surrogate across the corpus, and no real value is shuffled or stored outside its text.
"""

from __future__ import annotations

import hashlib
import hmac
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchbook.llm import entities
from branchbook.llm.frames import evaluate_once, row_key, join_results
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint_as_table

# After this many consecutive collisions, assume the format has few unused values left and allow longer surrogates.
_FORMAT_PRESERVING_ATTEMPTS = 8
_MAX_ATTEMPTS = 40


def replace_with_surrogates(
    documents: DataFrame,
    key: bytes,
    given_names: Sequence[Sequence[str]] = entities.GIVEN_NAMES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace names, secrets, e-mail, street and network addresses, and phone, card, account and national id numbers.

    A surrogate preserves the original's kind, script, letter case and punctuation, valid check digits, and a name's
    gender. ``given_names`` groups known names by script and gender; each is replaced by another from its group.
    Distinct entities never share a surrogate, and only given names can map to a real value from the corpus. Output is
    deterministic for a given key and corpus. Anyone with access to the query plans can also compute surrogates.

    Returns every row with its full text and ``n_replaced``. Null text stays null. A row's result depends only on its
    text, so null and duplicate ids are safe. Other columns pass through; an existing ``n_replaced`` is overwritten.
    """
    name_mapping = _build_name_mapping(given_names, key)
    extracted = _extract_mentions(documents, key, name_mapping, id_column, text_column)
    # Mentions are sparse, so rebalance to avoid writing one small file per input split.
    mentions = checkpoint_as_table(extracted.hint("rebalance", "key", "number")).rows
    surrogates = _assign_surrogates(
        mentions.where("kind IS NOT NULL")
        .select("entity", "kind", "template")
        .distinct(),
        key,
    )
    is_spaced = F.col("kind").isin(*entities.SPACED_KINDS).alias("is_spaced")
    replacement = F.struct("number", "n_kept", is_spaced, "surrogate")
    replacements_by_row = checkpoint_as_table(
        join_lookup(
            mentions, surrogates, ["entity"], "left", spread_by=["key", "number"]
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(replacement)).alias("replacements"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        text = F.col(text_column)
        replacements = result["replacements"]
        pattern = entities.mention_pattern(text, name_mapping)
        replaced = F.zip_with(
            F.regexp_extract_all(text, pattern, 0), replacements, _format_surrogate
        )
        return {
            text_column: F.when(result.isNull(), text).otherwise(
                _interleave(F.split(text, pattern), replaced)
            ),
            "n_replaced": F.zeroifnull(
                F.array_size(F.array_compact(replacements["surrogate"]))
            ).cast("long"),
        }

    return join_results(
        documents,
        row_key(id_column, text_column),
        replacements_by_row,
        build_output_columns,
    )


def _build_name_mapping(groups: Sequence[Sequence[str]], key: bytes) -> dict[str, str]:
    """Build a keyed cyclic permutation of each group, so the mapping is one-to-one and no name maps to itself."""
    names = [name for group in groups for name in group]
    if len(set(names)) < len(names) or any(len(group) < 2 for group in groups):
        raise ValueError(
            "each group needs two given names or more, and no name may be listed twice"
        )
    cycles = [
        sorted(group, key=lambda name: hmac.digest(key, name.encode(), "sha256"))
        for group in groups
    ]
    return {
        name: cycle[index - 1] for cycle in cycles for index, name in enumerate(cycle)
    }


def _extract_mentions(
    documents: DataFrame,
    key: bytes,
    name_mapping: dict[str, str],
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each mention's row ``key``, ``number`` and replacement metadata, without its original value."""
    text, mention, kind, value = map(F.col, (text_column, "mention", "kind", "value"))
    matches = F.regexp_extract_all(
        text, entities.mention_pattern(text, name_mapping), 0
    )
    mapped_name = F.try_element_at(
        _json_literal(name_mapping, "MAP<STRING, STRING>"), value
    )
    name_template = F.struct(
        mapped_name.alias("lead"), F.lit("").alias("mask"), F.lit("").alias("tail")
    )
    return (
        documents.select(
            evaluate_once(key=row_key(id_column, text_column), found=matches)
        )
        .select("key", F.posexplode("found").alias("number", "mention"))
        .select(
            "*", evaluate_once(kind=entities.classify_mention(mention, name_mapping))
        )
        .withColumn("n_kept", entities.preserved_prefix_length(mention, kind))
        .select(
            "*",
            evaluate_once(
                value=entities.canonicalize_entity(
                    F.substr(mention, F.col("n_kept") + 1), kind
                )
            ),
        )
        .withColumn(
            "template",
            F.when(kind == "given_name", name_template).otherwise(
                entities.build_surrogate_template(value, kind)
            ),
        )
        .withColumn("entity", _hmac_digest(kind, value, key))
        .drop("mention", "value")
    )


def _assign_surrogates(distinct_entities: DataFrame, key: bytes) -> MeasuredFrame:
    """Assign a unique ``surrogate`` to each ``entity``, retrying those whose candidate is in use or loses a tie-break."""
    pending = checkpoint_as_table(distinct_entities)
    reserved = pending.where("kind != 'given_name'").select("entity AS claim")
    assigned = MeasuredFrame(
        pending.rows.selectExpr("entity", "'' AS surrogate").limit(0), 0, 0
    )
    for attempt in range(_MAX_ATTEMPTS):
        if not pending.max_rows:
            return assigned
        candidates = pending.rows.select(
            "entity", "kind", evaluate_once(surrogate=_generate_surrogate(attempt))
        )
        by_digest = candidates.groupBy(
            _hmac_digest(F.col("kind"), F.col("surrogate"), key).alias("claim")
        )
        deduplicated = by_digest.agg(
            F.min(F.struct("entity", "surrogate")).alias("first")
        ).select("claim", "first.*")
        accepted = checkpoint_as_table(
            deduplicated.join(reserved.for_join(), "claim", "left_anti")
        )
        assigned = assigned.union(accepted.select("entity", "surrogate"))
        reserved = reserved.union(accepted.select("claim"))
        if accepted.max_rows == pending.max_rows:
            return assigned
        pending = checkpoint_as_table(
            pending.rows.join(accepted.for_join(), "entity", "left_anti")
        )
    raise RuntimeError(f"no free surrogate is left for {pending.max_rows} entities")


def _generate_surrogate(attempt: int) -> Column:
    mask, kind = F.col("template.mask"), F.col("kind")
    if attempt >= _FORMAT_PRESERVING_ATTEMPTS:
        extended_mask = F.concat(
            F.repeat(F.left(mask, F.lit(1)), attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS),
            mask,
        )
        mask = F.when(kind == "ip_address", "o.o.o.o").otherwise(extended_mask)
    choices_by_symbol = {
        symbol: list(choices) for symbol, choices in entities.ALPHABETS.items()
    }
    alphabets = _json_literal(choices_by_symbol, "MAP<STRING, ARRAY<STRING>>")

    def fill_placeholder(symbol: Column, index: Column) -> Column:
        choices = F.try_element_at(alphabets, symbol)
        choice_index = F.pmod(
            F.xxhash64("entity", F.lit(attempt), index), F.array_size(choices)
        )
        return F.coalesce(F.get(choices, choice_index.cast("int")), symbol)

    filled_mask = F.array_join(F.transform(F.split(mask, ""), fill_placeholder), "")
    return entities.finalize_surrogate(
        F.concat("template.lead", filled_mask, "template.tail"), kind
    )


def _format_surrogate(mention: Column, replacement: Column) -> Column:
    """Format the surrogate to match the original mention."""
    surrogate = replacement["surrogate"]
    prefix_length = replacement["n_kept"]
    value = F.substr(mention, prefix_length + 1)
    with_separators = _interleave(F.split(value, "[0-9A-Z]"), F.split(surrogate, ""))
    case_matched = F.when(value.rlike(r"\p{Ll}"), surrogate).otherwise(
        F.upper(surrogate)
    )
    body = F.when(replacement["is_spaced"], with_separators).otherwise(case_matched)
    return F.when(surrogate.isNull(), mention).otherwise(
        F.concat(F.left(mention, prefix_length), body)
    )


def _interleave(first: Column, second: Column) -> Column:
    return F.array_join(
        F.zip_with(first, second, lambda x, y: F.concat_ws("", x, y)), ""
    )


def _hmac_digest(kind: Column, value: Column, key: bytes) -> Column:
    """Return the HMAC-SHA256 of ``kind:value``, truncated to 128 bits."""
    key_block = hashlib.sha256(key).digest().ljust(64, b"\0")
    digest = F.concat_ws(":", kind, value).cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(
                F.concat(F.lit(bytes(byte ^ pad for byte in key_block)), digest), 256
            )
        )
    return F.substring(digest, 1, 16)


def _json_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
