"""Format conversations as training windows that fit a token budget.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. In roles and texts, ``<|`` and
backslashes are escaped with a backslash to prevent special token injection.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    transform,
)

from tallyhouse.llm.batches import (
    Columns,
    map_batches_to_column,
    fold_groups,
    map_batches,
)
from tallyhouse.llm.tokenizer import Vocabulary
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ordering import Slices
from tallyhouse.operators.ranges import explode_range
from tallyhouse.workspace import stage, stage_with_cleanup, stage_and_release

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, ASSISTANT = "system", "assistant"

_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_TURN_PATTERN = re.compile(
    f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL
)
_WINDOW_DDL = (
    "conv_id bigint, first_turn bigint, context_turns int, text string, "
    "loss_spans array<struct<start: int, end: int>>, input_ids array<int>, "
    "loss_mask array<boolean>, over_budget boolean, conversation_turns bigint"
)
_DIGEST_DDL = (
    "conv_id bigint, n_turns bigint, turns_sha256 binary, loss_chars bigint, loss_sha256 binary, "
    "formatted_chars bigint, n_windows bigint"
)
_HASH_COLUMNS = ("turns_sha256", "loss_sha256")
# Parsing windows needs little working memory, and larger batches split fewer conversations.
_READ_BATCH_BYTES = 1 << 23


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the ``tokens`` per window and on the history a window may repeat as context.

    A conversation starts a new chapter, and so a new window, every ``chapter_windows * tokens``
    tokens. Chapters are formatted independently to spread very long conversations across tasks.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    chapter_windows: int = 256

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.tokens or self.chapter_windows < 1:
            raise ValueError(
                "history must be shorter than a window, and a chapter no shorter"
            )

    @property
    def chapter_tokens(self) -> int:
        return self.tokens * self.chapter_windows


def format_conversations(
    turns: DataFrame, vocabulary: Vocabulary, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of complete turns.

    Each window starts with ``context_turns`` turns of context (the initial system turn and recent
    history), then continues from ``first_turn``, a zero-based index out of ``conversation_turns``.
    ``loss_spans`` in ``text`` and ``loss_mask`` over ``input_ids`` mark assistant text outside the
    context, so each response contributes to the loss once. The special tokens use the first two
    IDs after the vocabulary. Turns are never truncated: one that does not fit gets its own window,
    flagged ``over_budget``.

    Null roles and texts are treated as empty, and null IDs form a single conversation. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows remain separate turns.
    """
    cleaned_df = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        coalesce("turn", lit(0)).alias("turn"),
        *(
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    # Escaping at most doubles the byte length, and each token is at least one byte. This upper
    # bound shows that most conversations fit in one chapter without tokenizing them.
    max_tokens = F.sum(
        2 * (octet_length("role") + octet_length("text").cast("bigint")) + 4
    )
    sizes_df = cleaned_df.groupBy("conversation").agg(max_tokens.alias("most"))
    long_convs_df = stage(
        sizes_df.filter(col("most") > budget.chapter_tokens).select("conversation")
    )
    if long_convs_df.isEmpty():
        chapters_df = _group_into_single_chapters(cleaned_df)
    else:
        long_conv_turns_df = cleaned_df.join(long_convs_df, "conversation", "left_semi")
        split_fn = partial(_split_into_chapters, long_conv_turns_df, vocabulary, budget)
        chapters_df = _group_into_single_chapters(
            cleaned_df.join(long_convs_df, "conversation", "left_anti")
        ).unionByName(stage_with_cleanup(turns.sparkSession, split_fn))
    render_fn = partial(_render_windows, vocabulary=vocabulary, budget=budget)
    input_df = chapters_df.select("conversation.conv_id", "overall_turns", "turns")
    return map_batches(input_df, render_fn, _WINDOW_DDL)


def choose_windows(
    token_counts: Sequence[int], start: int, has_system: bool, budget: TokenBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's context turns and new turns, from turn ``start`` on."""
    offsets = list(accumulate(token_counts, initial=0))
    while start < len(token_counts):
        num_system_turns = int(has_system and start > 0)
        available_tokens = budget.tokens - offsets[num_system_turns]
        history_budget = min(
            budget.history_tokens, available_tokens - token_counts[start]
        )
        earliest_turn = max(
            bisect_left(offsets, offsets[start] - history_budget),
            start - budget.history_turns,
        )
        history_start = min(max(earliest_turn, num_system_turns), start)
        end = max(
            bisect_right(offsets, offsets[history_start] + available_tokens) - 1,
            start + 1,
        )
        yield [*range(num_system_turns), *range(history_start, start)], range(
            start, end
        )
        start = end


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and compute per-conversation checksums to detect data loss.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of the unescaped text in the loss spans.

    Windows may arrive in any order. Conversations whose windows are contiguous, as they are after
    formatting, are digested map-side; only the rest are shuffled.
    """
    fields = (
        "conv_id",
        "conversation_turns",
        "first_turn",
        "context_turns",
        "text",
        "loss_spans",
    )
    input_df = windows.select(struct(*fields).alias("apart"))
    ddl = f"digest struct<{_DIGEST_DDL}>, apart {dict(input_df.dtypes)['apart']}"
    parsed_df = stage_and_release(
        map_batches(input_df, _digest_complete_conversations, ddl, _READ_BATCH_BYTES)
    )
    digests_df, incomplete_df = (
        parsed_df.filter(isnotnull(name)).select(f"{name}.*")
        for name in parsed_df.columns
    )
    combined_df = digests_df.unionByName(
        fold_groups(
            incomplete_df, ["conv_id"], ["first_turn"], _compute_digests, _DIGEST_DDL
        )
    )
    # Digests do not compress, so they are stored as binary and hex-encoded only at the end.
    return combined_df.withColumns({name: lower(F.hex(name)) for name in _HASH_COLUMNS})


def escape(text: str) -> str:
    """Escape ``text`` so that it contains no ``<|``. Reversible with :func:`unescape`."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse :func:`escape` and decode the ``\\n`` sequence used for newlines in roles."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


class _EncodedTurn(NamedTuple):
    """A rendered and tokenized turn, with its character-level loss span and token loss mask."""

    text: str
    ids: np.ndarray
    target_chars: tuple[int, int] | None
    target_ids: np.ndarray


def _group_into_single_chapters(turns: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct(*_SORT_COLUMNS)))
    indexed_turns = transform(
        sorted_turns,
        lambda turn, index: struct(
            index.cast("bigint").alias("position"),
            lit(False).alias("carried"),
            turn["role"].alias("role"),
            turn["text"].alias("text"),
        ),
    )
    turn_count = count("*").alias("overall_turns")
    return turns.groupBy("conversation").agg(turn_count, indexed_turns.alias("turns"))


def _split_into_chapters(
    turns: DataFrame, vocabulary: Vocabulary, budget: TokenBudget
) -> DataFrame:
    """Bucket turns into chapters by cumulative token count and copy context into later chapters."""

    def count_tokens(roles: pa.Array, texts: pa.Array) -> list[int]:
        return [len(turn.ids) for turn in _encode_turns(roles, texts, vocabulary)]

    token_count = map_batches_to_column(
        count_tokens, "bigint", col("role"), col("text")
    )
    counted_df = stage(
        turns.withColumns(
            {"tokens": token_count, "copy": monotonically_increasing_id()}
        )
    )
    slices = Slices.of_result(counted_df, ["conversation"], [*_SORT_COLUMNS, "copy"])
    chapter_size = budget.chapter_tokens
    bucketed_df = stage_and_release(
        slices.running_sums(tokens=col("tokens"), turns=lit(1)).selectExpr(
            "conversation",
            "overall_turns",
            "running_turns - 1 AS position",
            "role",
            "text",
            f"(running_tokens - tokens) DIV {chapter_size} AS chapter",
            f"{chapter_size} - (running_tokens - tokens) % {chapter_size} AS to_next_chapter",
            f"overall_tokens DIV {chapter_size} AS last_chapter",
        )
    )
    history_df = bucketed_df.filter(col("to_next_chapter") <= budget.history_tokens)
    system_turns_df = bucketed_df.filter(
        (col("position") == 0) & (col("role") == SYSTEM)
    )
    context_dfs = [
        history_df.withColumn("chapter", col("chapter") + 1),
        explode_range(system_turns_df, lit(1), col("last_chapter"), "chapter"),
    ]
    chapter_turns_df = bucketed_df.withColumn("carried", lit(False)).unionByName(
        union_all(context_dfs).withColumn("carried", lit(True))
    )
    sorted_turns = sort_array(
        collect_list(struct("position", "carried", "role", "text"))
    )
    chapter_groups = chapter_turns_df.groupBy(
        "conversation", "overall_turns", "chapter"
    )
    return chapter_groups.agg(sorted_turns.alias("turns")).drop("chapter")


def _encode_turns(
    roles: pa.Array, texts: pa.Array, vocabulary: Vocabulary
) -> Iterator[_EncodedTurn]:
    encoder, roles = vocabulary.encoder(), roles.to_pylist()
    headers = [escape(role).replace("\n", "\\n") + "\n" for role in roles]
    bodies = [escape(text) for text in texts.to_pylist()]
    ids, offsets = encoder.encode(
        pa.array([*headers, *bodies, "\n"], pa.large_string())
    )
    *sequences, newline_ids = (
        ids[start:end] for start, end in pairwise(offsets.tolist())
    )
    prefix_ids = [encoder.size]
    suffix_ids = [encoder.size + 1, *newline_ids]
    turns = zip(
        roles, headers, bodies, sequences[: len(roles)], sequences[len(roles) :]
    )
    for role, header, body, header_ids, body_ids in turns:
        turn_ids = np.concatenate(
            [prefix_ids, header_ids, body_ids, suffix_ids], dtype=np.int32
        )
        loss_span = None
        loss_mask = np.zeros(len(turn_ids), bool)
        if role == ASSISTANT:
            loss_span = len(START + header), len(START + header) + len(body)
            loss_mask[1 + len(header_ids) : -len(suffix_ids)] = True
        yield _EncodedTurn(
            f"{START}{header}{body}{END}\n", turn_ids, loss_span, loss_mask
        )


def _render_windows(
    conv_ids: pa.Array,
    totals: pa.Array,
    chapters: pa.Array,
    vocabulary: Vocabulary,
    budget: TokenBudget,
) -> Columns:
    _, _, roles, texts = chapters.flatten().flatten()
    encoded_turns = _encode_turns(roles, texts, vocabulary)
    columns = defaultdict(list)
    for conv_id, total_turns, rows in zip(
        conv_ids.to_pylist(), totals.to_pylist(), chapters.to_pylist()
    ):
        turns = list(islice(encoded_turns, len(rows)))
        has_system = (rows[0]["position"], rows[0]["role"]) == (0, SYSTEM)
        token_counts = [len(turn.ids) for turn in turns]
        num_context_turns = sum(row["carried"] for row in rows)
        for context_idx, new_range in choose_windows(
            token_counts, num_context_turns, has_system, budget
        ):
            window = _build_window(
                [turns[index] for index in context_idx],
                turns[new_range.start : new_range.stop],
            )
            window["conv_id"], window["first_turn"] = (
                conv_id,
                rows[new_range.start]["position"],
            )
            window["over_budget"] = len(window["input_ids"]) > budget.tokens
            window["conversation_turns"] = total_turns
            for name, value in window.items():
                columns[name].append(value)
    return columns


def _build_window(context: list[_EncodedTurn], new_turns: list[_EncodedTurn]) -> dict:
    turns = context + new_turns
    offsets = list(accumulate((len(turn.text) for turn in turns), initial=0))[
        len(context) :
    ]
    context_mask = np.zeros(sum(len(turn.ids) for turn in context), bool)
    return {
        "context_turns": len(context),
        "text": "".join(turn.text for turn in turns),
        "loss_spans": [
            (offset + turn.target_chars[0], offset + turn.target_chars[1])
            for offset, turn in zip(offsets, new_turns)
            if turn.target_chars
        ],
        "input_ids": np.concatenate([turn.ids for turn in turns]),
        "loss_mask": np.concatenate(
            [context_mask, *(turn.target_ids for turn in new_turns)]
        ),
    }


def _digest_complete_conversations(windows: pa.Array) -> Columns:
    """Return a ``digest`` per complete, contiguous conversation and other windows as ``apart``."""
    digests, remaining_windows = [], []
    for conv_id, group in groupby(windows.to_pylist(), itemgetter("conv_id")):
        sorted_windows = sorted(group, key=itemgetter("first_turn"))
        digest = _compute_digests(sorted_windows)
        if digest["n_turns"] == sorted_windows[0]["conversation_turns"]:
            digests.append({"conv_id": conv_id, **digest})
        else:
            remaining_windows += sorted_windows
    return {
        "digest": digests + [None] * len(remaining_windows),
        "apart": [None] * len(digests) + remaining_windows,
    }


def _compute_digests(windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in _TURN_PATTERN.findall(window["text"])[
            window["context_turns"] :
        ]:
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return counts | {
        "turns_sha256": turns_hash.digest(),
        "loss_sha256": loss_hash.digest(),
    }
