"""Convert chat logs into training text.

A service that logs the full conversation at every turn produces a series of snapshots, each a prefix of
the next. Rendering all of them would overrepresent the early turns in training. Snapshots are detected
with rolling hashes of each conversation's prefixes, and only the maximal conversations are rendered.

The input has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.
``turn`` is used only as a sort key. Messages with the same turn number are all kept, ordered by role and
then by the SHA-256 of the text, and null turn numbers sort last. A null role becomes ``unknown``, null
text becomes an empty string, and text is never truncated. Duplicate rows are removed, rows with a null
``conv_id`` are dropped, and empty input produces an empty result.

Messages are ranked with a distributed sort and then processed in *parts*, so a very long conversation
cannot overload a single task, regardless of how its turns are numbered. After every ``part_turns``
messages, the next user message starts a new part, so a response always stays in the same part as its prompt.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.workspace import Workspace, materialize_result
from creditloom.operators.ordered import running_totals
from creditloom.validation import require_columns

DEFAULT_TURNS_PER_PART = 4096

_PART_KEYS = ["conv_id", "part"]
_MESSAGE_SORT_KEYS = ["is_unnumbered", "turn", "role", "digest"]
_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a message as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``.

    The training loss applies to the text and closing marker of messages whose role is in ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defuse(self, content: Column) -> Column:
        """Escape markers in ``content`` with a space after their first character, to prevent turn injection."""
        markers = [
            marker
            for marker in map(str.strip, (self.opening, self.after_role, self.closing))
            if marker[1:]
        ]
        pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
        )
        return F.regexp_replace(content, pattern, "$0 ") if markers else content


def format_chats(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = DEFAULT_TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations, with one row per ``conv_id`` and ``part`` (0 to ``n_parts - 1``).

    A typical conversation has a single part. ``text`` contains ``n_turns`` messages. ``trained_spans`` holds
    the ``start`` and ``end`` offsets, in code points, of each span that the loss applies to.
    """
    sort_key = F.struct(*_MESSAGE_SORT_KEYS).alias("place")
    with Workspace(messages.sparkSession, "chats") as workspace:
        message_parts = _assign_message_parts(messages, part_turns, workspace)
        maximal_parts = materialize_result(
            _select_maximal_parts(message_parts, workspace), "maximal-chats"
        )
        # Only messages after the first part need a part lookup, and most logs have none.
        overflow = materialize_result(
            message_parts.filter("part > 0").select("conv_id", sort_key, "part"),
            "chat-overflow",
        )

    with_part = (
        _clean_messages(messages)
        .select("*", sort_key)
        .join(overflow, ["conv_id", "place"], "left")
        .fillna(0, "part")
    )
    sorted_messages = F.sort_array(F.collect_set(F.struct(*_MESSAGE_SORT_KEYS, "text")))
    parts = (
        with_part.groupBy(*_PART_KEYS)
        .agg(sorted_messages.alias("messages"))
        .join(maximal_parts, _PART_KEYS)
    )

    def render_message(message: Column) -> Column:
        header = F.concat(
            F.lit(template.opening),
            template.defuse(message["role"]),
            F.lit(template.after_role),
        )
        body = F.concat(template.defuse(message["text"]), F.lit(template.closing))
        is_trained = message["role"].isin(list(template.trained_roles))
        return F.struct(
            header.alias("head"), body.alias("body"), is_trained.alias("is_trained")
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(message["head"])
        end = start + F.length(message["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["is_trained"], appended).otherwise(acc["spans"])
        return F.struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    initial_acc = F.struct(F.lit(0), F.array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    texts = F.transform(
        "rendered",
        lambda turn: F.concat(turn["head"], turn["body"], F.lit(template.separator)),
    )
    return parts.withColumn("rendered", F.transform("messages", render_message)).select(
        *_PART_KEYS,
        "n_parts",
        F.size("rendered").alias("n_turns"),
        F.array_join(texts, "").alias("text"),
        F.aggregate("rendered", initial_acc, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )


def drop_prefix_conversations(
    messages: DataFrame, part_turns: int = DEFAULT_TURNS_PER_PART
) -> DataFrame:
    """Return the parts of conversations that are not a prefix of a longer one. Duplicates keep the lowest ID.

    Conversations are compared by 128-bit hashes of their roles and texts. No text is shuffled.
    """
    with Workspace(messages.sparkSession, "chats") as workspace:
        message_parts = _assign_message_parts(messages, part_turns, workspace)
        return materialize_result(
            _select_maximal_parts(message_parts, workspace), "maximal-chats"
        )


def _assign_message_parts(
    messages: DataFrame, part_turns: int, workspace: Workspace
) -> DataFrame:
    """Deduplicate messages, drop their text, and add a 1-based ``position``, a ``part`` and an ``is_last`` flag."""
    if part_turns < 1:
        raise ValueError(f"A part must have at least one turn, got {part_turns}")
    digests = (
        _clean_messages(messages)
        .drop("text")
        .distinct()
        .withColumn("messages", F.lit(1))
    )
    ranked = running_totals(
        digests, _MESSAGE_SORT_KEYS, ["messages"], by=["conv_id"]
    ).selectExpr(
        "conv_id",
        *_MESSAGE_SORT_KEYS,
        "messages_before + 1 AS position",
        f"messages_before div {part_turns} AS stretch",
        "messages_before + 1 = messages_total AS is_last",
    )
    ranked = workspace.store(ranked)

    later_chunks = ranked.filter("stretch > 0")
    split_points = later_chunks.groupBy("conv_id", "stretch").agg(
        F.expr("min(position) FILTER (WHERE role = 'user') AS cut")
    )
    split_counts = split_points.withColumn(
        "cuts", F.count("cut").over(Window.partitionBy("conv_id").orderBy("stretch"))
    )
    with_part = later_chunks.join(split_counts, ["conv_id", "stretch"]).withColumn(
        "part", F.expr("cuts - IF(position < cut, 1, 0)")
    )
    first_chunk = ranked.filter("stretch = 0").withColumnRenamed("stretch", "part")
    return first_chunk.unionByName(
        workspace.store(with_part.select(*first_chunk.columns))
    )


def _select_maximal_parts(message_parts: DataFrame, workspace: Workspace) -> DataFrame:
    # Hash each message with its position so that the XOR over a prefix is order-sensitive.
    message_hashes = {
        name: F.xxhash64(F.lit(name), "position", "role", "digest")
        for name in _HASH_COLUMNS
    }
    previous_hashes = {
        f"previous_{name}": F.col(name).bitwiseXOR(hash_col)
        for name, hash_col in message_hashes.items()
    }
    prefixes = workspace.store(
        _compute_prefix_hashes(message_parts.withColumns(message_hashes))
        .withColumns(previous_hashes)
        .drop(*_MESSAGE_SORT_KEYS)
    )

    deduplicated = (
        prefixes.filter("is_last")
        .groupBy("position", *_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    proper_prefixes = prefixes.selectExpr(
        "position - 1 AS position",
        *(f"previous_{name} AS {name}" for name in _HASH_COLUMNS),
    )
    maximal = deduplicated.join(
        proper_prefixes.distinct(), ["position", *_HASH_COLUMNS], "left_anti"
    )
    parts = (
        prefixes.select(*_PART_KEYS).distinct().join(maximal, "conv_id", "left_semi")
    )
    return parts.withColumn("n_parts", F.count("*").over(Window.partitionBy("conv_id")))


def _clean_messages(messages: DataFrame) -> DataFrame:
    require_columns(messages, ["conv_id", "turn", "role", "text"])
    return messages.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "unhex(sha2(coalesce(text, ''), 256)) AS digest",
        "coalesce(text, '') AS text",
    )


def _compute_prefix_hashes(hashes: DataFrame) -> DataFrame:
    """Replace each message hash with its prefix hash. The per-conversation window reads only one row per part."""
    part_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_parts_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_hashes = hashes.groupBy(*_PART_KEYS).agg(
        *(F.bit_xor(name).alias(name) for name in _HASH_COLUMNS)
    )
    prior_hashes = part_hashes.select(
        *_PART_KEYS,
        *(
            F.zeroifnull(F.bit_xor(name).over(prior_parts_window)).alias(f"_{name}")
            for name in _HASH_COLUMNS
        ),
    )
    joined = hashes.withColumns(
        {name: F.bit_xor(name).over(part_window) for name in _HASH_COLUMNS}
    ).join(prior_hashes, _PART_KEYS)
    return joined.withColumns(
        {name: F.expr(f"{name} ^ _{name}") for name in _HASH_COLUMNS}
    ).select(*hashes.columns)
