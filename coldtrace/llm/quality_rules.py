"""Text-quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was
measured and one failure bit per rule, so a policy (a named, versioned set of
rules that reject) is a bitwise test over stored numbers, and the effect of
leaving a rule out is counted without reading a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.textarrays import NOT_SPACE, TextBlock, hash_spans, text_blocks

REPEAT_WINDOW = 3
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_MEASURE_TYPE = pa.struct([(name, pa.int64()) for name in MEASURES])


@dataclass(frozen=True)
class Rule:
    """A named test over measured columns, true for documents that fail it."""

    name: str
    fails: Column | str


@dataclass(frozen=True)
class Policy:
    """Which rules reject a document; a new version gets a new name."""

    version: str
    rules: tuple[str, ...]


# The order fixes each rule's bit: new rules go to the end.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbol_heavy", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "n_lines >= 4 and 10 * n_dup_lines > 5 * n_lines"),
    Rule("odd_word_length", "word_chars > 25 * n_words or word_chars < 2 * n_words"),
)
BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_phrases"))
FULL_POLICY = Policy("full-1", tuple(rule.name for rule in RULES))


def measure_block(block: TextBlock) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for the rows of a block."""
    data, rows = block.data, block.rows
    words = block.words(NOT_SPACE, lower=False)
    in_word = NOT_SPACE[data]
    starts, ends, row_lines = block.runs(data != 0x0A)
    filled = np.add.reduceat(np.append(in_word, False).astype(np.int64), starts) > 0 if len(starts) else np.zeros(0, bool)
    lines = hash_spans(data, starts, ends)
    grams, row_grams = words.ngrams(REPEAT_WINDOW)
    dup_lines, repeats, n_lines = (np.zeros(rows, np.int64) for _ in range(3))
    for row in range(rows):
        own = lines[row_lines[row] : row_lines[row + 1]][filled[row_lines[row] : row_lines[row + 1]]]
        n_lines[row] = len(own)
        if len(own) > 1:
            dup_lines[row] = len(own) - len(np.unique(own))
        own = grams[row_grams[row] : row_grams[row + 1]]
        if len(own) > 1:
            order = np.argsort(own, kind="stable")
            same = own[order[1:]] == own[order[:-1]]
            if same.any():
                covered = np.zeros(len(own) + REPEAT_WINDOW - 1, bool)
                again = np.concatenate((order[1:][same], order[:-1][same]))
                for k in range(REPEAT_WINDOW):
                    covered[again + k] = True
                repeats[row] = covered.sum()
    chars = block.count(in_word & ((data & 0xC0) != 0x80))
    return [np.diff(words.row_words), chars, block.count(_SYMBOLS[data]), n_lines, dup_lines, repeats]


def _measure(texts: pa.Array) -> pa.Array:
    parts = [measure_block(block) for block in text_blocks(texts)]
    columns = [np.concatenate(column) for column in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(_MEASURE_TYPE))


def rule_ledger(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a ``ledger`` struct: the measurements and ``failed_bits``.

    Words are runs of characters other than ASCII white space.  A null text
    counts as empty and has no words.  Rows are kept as they come, repeated
    ones too, and other columns pass through (an older ``ledger`` is replaced).
    """
    measure = F.arrow_udf(_measure, ", ".join(f"{name} bigint" for name in MEASURES)).asNondeterministic()
    measured = docs.withColumn("ledger", measure(F.col(text)))
    bits = F.lit(0).cast("long")
    for place, rule in enumerate(rules):
        fails = F.expr(rule.fails) if isinstance(rule.fails, str) else rule.fails
        bits = bits.bitwiseOR(F.when(fails, F.lit(1 << place)).otherwise(F.lit(0)).cast("long"))
    return (
        measured.select(F.struct(*docs.columns).alias("row"), "ledger.*")
        .select("row", F.struct(*MEASURES, bits.alias("failed_bits")).alias("ledger"))
        .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "ledger"], "ledger")
    )


def policy_mask(policy: Policy, rules: tuple[Rule, ...] = RULES) -> int:
    """The failure bits that reject a document under ``policy``."""
    places = {rule.name: place for place, rule in enumerate(rules)}
    return sum(1 << places[name] for name in set(policy.rules))


def rejected(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """True where the ledger fails any rule of ``policy``."""
    return F.col("ledger.failed_bits").bitwiseAND(F.lit(policy_mask(policy, rules))) != 0


def ablations(ledger: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it rejects."""
    mask = policy_mask(policy, rules)
    own = ledger.select(F.col("ledger.failed_bits").bitwiseAND(F.lit(mask)).alias("bits"))
    patterns = own.groupBy("bits").count()
    places = {rule.name: 1 << place for place, rule in enumerate(rules)}
    wanted = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(places[n]).alias("bit")) for n in policy.rules]))
    return (
        patterns.select("bits", "count", wanted.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this_rule"),
        )
    )
