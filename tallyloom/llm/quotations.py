"""Chat formatting: reconstruct reply-ordered conversations from messages that quote each other.

A line's quote level is its number of leading ``>`` markers. Quoted lines and sentences are
normalised and hashed, so they match regardless of wrapping, case or punctuation. They are then
joined to the earliest message in the conversation that contains them unquoted. A message's parent
is the source of its shallowest quote. Replies follow their parent in depth-first order, and all
other messages stay in turn order. The module uses only DataFrame operations, and no step collects
a whole conversation in one task. Text is parsed once, and shuffled once after quotes are stripped.

Edge cases: null text stays null, and a quote-only message becomes empty. A null ``conv_id`` is
treated as a separate conversation, and null turns sort last. Exact duplicate rows are deduplicated,
and other ties on turn are broken by role and then by text hash. A quote whose source is missing or
comes later is stripped but not linked. Text is never truncated. Empty input produces an empty
result, and other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tallyloom.llm.expressions import let, null_to_empty
from tallyloom.llm.tables import store
from tallyloom.operators.keys import add_sequence_key
from tallyloom.operators.ordered import look_back, sum_before
from tallyloom.operators.relational import lookup, union_all

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
_ATTRIBUTION_PATTERN = r"(?i)\b(wrote|writes|said|schrieb|a écrit|escribió)[^:]*:\s*$"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+|\n"

# Matches any word separator other than a single space.
_IRREGULAR_SEPARATOR_PATTERN = r"[^\p{L}\p{N}](?:[^\p{L}\p{N}]+|(?<! ))"


def thread_conversations(messages: DataFrame) -> DataFrame:
    """Thread messages (``conv_id``, ``turn``, ``role``, ``text``) and strip their quotes.

    ``position`` is the zero-based index in reply order. ``reply_to`` is the parent message's turn,
    ``depth`` is the number of ancestors, and ``quoted`` lists the source ``turn`` for each quote
    ``level`` that could be resolved.
    """
    parsed_df = store(_parse_messages(messages), "parsed-messages")
    hashed_df = parsed_df.select("identity", "passages").distinct()
    keyed_df = add_sequence_key(hashed_df, "message", ["identity"])
    keyed_df = keyed_df.select("*", "identity.conv_id", "identity.turn")

    replies = keyed_df.select("identity", "conv_id", "message")
    replies = store(replies.join(link_quotes(keyed_df), "message", "left"), "replies")
    positions = compute_reply_order(replies.select("conv_id", "message", "parent"))
    return (
        replies.join(positions, "message")
        .join(parsed_df.select("identity", "text").distinct(), "identity")
        .select(
            "conv_id",
            "position",
            "identity.turn",
            "identity.role",
            "text",
            get("quoted", 0)["turn"].alias("reply_to"),
            "depth",
            coalesce("quoted", array()).alias("quoted"),
        )
    )


def link_quotes(messages: DataFrame) -> DataFrame:
    """Return the ``parent`` and ``quoted`` turns of each ``message`` with a resolved quote.

    If the passages at one level match several messages, the one with the most quoted characters is
    selected, with ties going to the latest. This keeps a common phrase from outweighing the rest of
    a quote.
    """
    passages = messages.select("conv_id", "message", "turn", inline("passages")).select(
        "message", "turn", "level", "size", struct("conv_id", "digest").alias("passage")
    )
    earliest_message = F.min(struct("message", "turn")).alias("original")
    originals = passages.filter("level = 0").groupBy("passage").agg(earliest_message)
    return (
        lookup(passages.filter("level > 0"), originals, "passage")
        .filter("original.message < message")
        .groupBy("message", "level", "original")
        .agg(F.sum("size").alias("size"))
        .groupBy("message", "level")
        .agg(F.max(struct("size", "original"))["original"].alias("original"))
        .groupBy("message")
        .agg(
            min_by("original.message", "level").alias("parent"),
            sort_array(collect_list(struct("level", "original.turn"))).alias("quoted"),
        )
    )


def compute_reply_order(replies: DataFrame) -> DataFrame:
    """Compute the depth-first ``position`` and ``depth`` of each ``message`` from its ``parent``.

    ``replies`` should already be materialised. A message follows its parent and the subtrees of its
    earlier siblings. Subtree sizes are sums over descendants, and positions are sums over
    ancestors. Both use pointer jumping (1, 2, 4, ... levels), so the number of passes is
    logarithmic in the maximum depth. Each pass rewrites only the messages deep enough for its jump.
    """
    sized_df = store(replies.join(_compute_thread_sizes(replies), "message"), "threads")
    prefix_sums = {"before": sum_before(col("size"))}
    offsets = look_back(
        sized_df, ["conv_id", "parent"], ["message"], prefix_sums
    ).selectExpr(
        "message",
        "parent AS ancestor",
        "before + int(isnotnull(parent)) AS position",
        "bigint(isnotnull(parent)) AS depth",
    )
    resolved_dfs = []
    while True:
        offsets = store(offsets, "places")
        resolved_dfs.append(offsets.filter("ancestor IS NULL"))
        pending_df = offsets.filter("ancestor IS NOT NULL")
        if pending_df.isEmpty():
            return union_all(resolved_dfs).drop("ancestor")
        ancestors = union_all([*resolved_dfs, pending_df]).toDF(
            "ancestor", "further", "start", "top"
        )
        offsets = pending_df.join(ancestors, "ancestor").selectExpr(
            "message",
            "further AS ancestor",
            "start + position AS position",
            "top + depth AS depth",
        )


def _compute_thread_sizes(replies: DataFrame) -> DataFrame:
    """Compute the subtree ``size`` of each ``message``, counting itself and all its descendants.

    In each pointer-jumping pass, a message contributes to its ancestor k levels up the number of
    messages in the top k levels of its own subtree.
    """
    partial_sizes = [replies.selectExpr("message", "1L AS size")]
    pointers = replies.selectExpr(
        "message", "parent AS ancestor", "1L AS size"
    ).dropna()
    while not pointers.isEmpty():
        partial_sizes.append(pointers.selectExpr("ancestor AS message", "size"))
        increments = (
            partial_sizes[-1].groupBy("message").agg(F.sum("size").alias("gain"))
        )
        next_pointers = (
            pointers.join(
                pointers.selectExpr("message AS ancestor", "ancestor AS further"),
                "ancestor",
            )
            .join(increments, "message", "left")
            .selectExpr("message", "further AS ancestor", "size + nvl(gain, 0) AS size")
        )
        pointers = store(next_pointers, "ancestors")
    return union_all(partial_sizes).groupBy("message").agg(F.sum("size").alias("size"))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into unquoted ``text``, hashed ``passages`` and an ``identity`` sort key."""
    is_turn_null = isnull("turn").alias("unplaced")
    digest = xxhash64("text").alias("digest")

    def extract_fields(lines: Column) -> Column:
        unquoted_text = when(isnotnull("text"), _strip_quotes(lines))
        return array(
            struct(
                unquoted_text.alias("text"), _extract_passages(lines).alias("passages")
            )
        )

    return messages.select(
        struct("conv_id", is_turn_null, "turn", "role", digest).alias("identity"),
        inline_outer(let(_parse_lines("text"), extract_fields)),
    )


def _parse_lines(text_col: str) -> Column:
    """Parse each line into its quote ``level`` and its ``content`` without quote markers."""

    def parse_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        content = regexp_replace(line, f"{_QUOTE_PREFIX_PATTERN}>", "")
        return struct(level.alias("level"), content.alias("content"))

    return transform(split(null_to_empty(text_col), r"\r?\n"), parse_line)


def _strip_quotes(lines: Column) -> Column:
    """Return the text without quoted lines or their attribution lines, such as "Kim wrote:"."""

    def should_keep(line: Column, i: Column) -> Column:
        precedes_quote = coalesce(get(lines, i + 1)["level"], lit(0)) > 0
        return (line["level"] == 0) & ~(
            precedes_quote & line["content"].rlike(_ATTRIBUTION_PATTERN)
        )

    return btrim(array_join(F.filter(lines, should_keep)["content"], "\n"), lit("\n"))


def _extract_passages(lines: Column) -> Column:
    """Return the ``level``, ``digest`` and ``size`` of each line and each unwrapped sentence."""

    def extract_at_level(level: Column) -> Column:
        def mask_line(line: Column) -> Column:
            has_text_at_level = (line["level"] == level) & line["content"].rlike(r"\S")
            return when(has_text_at_level, line["content"]).otherwise("\n")

        def append_sentences(contents: Column) -> Column:
            return concat(
                contents, split(array_join(contents, " "), _SENTENCE_BREAK_PATTERN)
            )

        def to_passage_struct(passage: Column) -> Column:
            fields = {
                "level": level,
                "digest": xxhash64(passage),
                "size": length(passage),
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        def normalise(passage: Column) -> Column:
            return trim(
                regexp_replace(lower(passage), _IRREGULAR_SEPARATOR_PATTERN, " ")
            )

        normalised = transform(
            array_distinct(let(transform(lines, mask_line), append_sentences)),
            normalise,
        )
        return transform(array_except(normalised, array(lit(""))), to_passage_struct)

    return flatten(transform(array_distinct(lines["level"]), extract_at_level))
