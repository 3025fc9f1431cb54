"""Collapse cumulative snapshots of chats, and render the conversations that remain.

A chat service often logs the whole conversation again after each turn. Every prefix of turns gets
a 128-bit rolling hash, and a conversation goes if its last hash is an earlier hash of another. Of
equal conversations the smallest ``conv_id`` stays. Only built-in functions are used.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, with
null last and ties by role and then by a hash of the text; only that order matters, not the numbers.
Repeated rows count once. A null text is empty, a null role is "unknown", and rows without a
``conv_id`` are left out.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit, struct, transform

from gapwise.functions.sql import aggregate, derive
from gapwise.plans.cluster import look_up, pin, workspace

# Turns are gathered in parts of this many turn numbers, so an endless chat is shared by many tasks.
TURNS_PER_PART = 4096

_HASH_COLUMNS = ["high", "low"]
_PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """What surrounds each turn, ChatML by default, and whose turns a model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def find_maximal_conversations(
    turns: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """The ``conv_id`` of each conversation that no other continues, and its ``n_copies``."""
    return _filter_maximal(_compute_prefix_hashes(turns, part_turns))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations: one row each, or one for each ``part`` of a very long one.

    ``loss_spans`` holds the ``start`` and ``end``, in code points of ``text``, of what the trained
    role says, with the mark that closes its turn.
    """
    prefixes = _compute_prefix_hashes(turns, part_turns)
    kept_parts = look_up(
        prefixes.select(*_PART_KEY).distinct(), _filter_maximal(prefixes), ["conv_id"]
    )
    # Only hashes have moved so far. Texts are shuffled once, for both gathering and joining.
    kept = _split_into_parts(turns, part_turns, "text").join(kept_parts, _PART_KEY)

    def dressed(turn):
        head = concat(lit(template.before_role), turn["role"], lit(template.after_role))
        body = concat(turn["text"], lit(template.after_text))
        trained = turn["role"] == template.trained_role
        return struct(head.alias("head"), body.alias("body"), trained.alias("trained"))

    next_end = "(ends, turn) -> ends || array(array_max(ends) + length(turn.head || turn.body))"
    span = "named_struct('start', ends[i] + length(turn.head), 'end', ends[i + 1])"
    return (
        kept.withColumn("turns", transform("turns", dressed))
        .withColumn("ends", expr(f"aggregate(turns, array(0), {next_end})"))
        .selectExpr(
            "conv_id",
            "part",
            "n_copies",
            "size(turns) AS n_turns",
            "array_join(transform(turns, turn -> turn.head || turn.body), '') AS text",
            f"array_compact(transform(turns, (turn, i) -> if(turn.trained, {span}, NULL)))"
            " AS loss_spans",
        )
    )


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    wholes = prefixes.where("is_last")
    distinct = aggregate(
        wholes, _HASH_COLUMNS, conv_id="min(conv_id)", n_copies="count(*)"
    )
    continued = prefixes.where("NOT is_last").select(*_HASH_COLUMNS).distinct()
    return distinct.join(continued, _HASH_COLUMNS, "left_anti").drop(*_HASH_COLUMNS)


def _split_into_parts(turns: DataFrame, part_turns: int, *keep: str) -> DataFrame:
    """The distinct, hashed turns of each part in order. Unnumbered ones end the last part."""
    if part_turns < 1:
        raise ValueError("a part must hold at least one turn")
    digests = (f"xxhash64('{half}', role, text) AS {half}" for half in _HASH_COLUMNS)
    said = ", ".join(["turn IS NULL AS unnumbered", "turn", "role", *digests, *keep])
    filled = turns.dropna(subset="conv_id").fillna({"role": "unknown", "text": ""})
    part = f"turn DIV {part_turns} AS part"
    rows = filled.selectExpr("conv_id", "turn", part, f"struct({said}) AS said")
    last_parts = aggregate(rows, ["conv_id"], part="nvl(max(part), 0)")
    unnumbered = look_up(
        rows.where("turn IS NULL").drop("part"), last_parts, ["conv_id"]
    )
    placed = rows.where("turn IS NOT NULL").unionByName(unnumbered)
    return aggregate(placed, _PART_KEY, turns="sort_array(collect_set(said))")


def _compute_prefix_hashes(turns: DataFrame, part_turns: int) -> DataFrame:
    """Roll a hash over each conversation: the XOR of its turns so far, each hashed with its place.

    Within a part it is a running XOR, and each part starts from the XOR of the parts before it.
    Only one short row for each part is ever grouped by conversation.
    """
    whole = "OVER (PARTITION BY conv_id)"
    in_order = "OVER (PARTITION BY conv_id ORDER BY part)"
    in_part = "OVER (PARTITION BY conv_id, part ORDER BY i)"
    with workspace(turns.sparkSession) as keep:
        placed = _split_into_parts(turns, part_turns).selectExpr(
            *_PART_KEY, "posexplode(turns) AS (i, turn)"
        )
        hashed = keep(
            placed.select(*_PART_KEY, "i", *(f"turn.{half}" for half in _HASH_COLUMNS))
        )
        extents = aggregate(hashed, _PART_KEY, n="count(*)").selectExpr(
            *_PART_KEY, f"sum(n) {in_order} - n AS before", f"sum(n) {whole} AS n_turns"
        )
        terms = derive(
            hashed.join(extents, _PART_KEY),
            is_last="before + i = n_turns - 1",
            **{half: f"xxhash64(before + i, {half})" for half in _HASH_COLUMNS},
        )
        totals = aggregate(
            terms, _PART_KEY, **{half: f"bit_xor({half})" for half in _HASH_COLUMNS}
        )
        carried = (
            f"bit_xor({half}) {in_order} ^ {half} AS {half}_before"
            for half in _HASH_COLUMNS
        )
        rolled = (
            f"{half}_before ^ bit_xor({half}) {in_part} AS {half}"
            for half in _HASH_COLUMNS
        )
        prefixes = terms.join(totals.selectExpr(*_PART_KEY, *carried), _PART_KEY)
        return pin(prefixes.selectExpr(*_PART_KEY, "is_last", *rolled))
