"""Convert conversations to token ids and loss masks for training.

Each text is encoded separately, and the template's control tokens are inserted as reserved ids
above the vocabulary. As a result, no token spans two turns and no text can inject a control token.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    format_string,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    xxhash64,
)

from tillstream.llm import tasks
from tillstream.llm.tables import lean_scratch, sanitize_text
from tillstream.llm.tasks import Batches, Columns, numbers
from tillstream.llm.tokens import Encoder, encoder_for, broadcast_tokenizer
from tillstream.operators.sequences import Sequences, collect_ordered, running_sum
from tillstream.scratch import materialize

PART_TOKENS = 32_768

_ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_DIGEST_COLUMNS = {
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}
_DIGEST_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens of a chat format. Each must have at least two characters and no backslash.

    begin: the token that starts a conversation.
    roles: the opening and closing delimiters of each role. Opening delimiters must be unique.
    other_role: delimiters for any other role, laid out as first, role name, second, text, third.
    learned_roles: the roles whose text is included in the loss.
    learn_to_stop: whether their closing delimiters are also included in the loss.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_DELIMITERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_to_stop: bool = True

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.marks):
            raise ValueError(
                "a control string needs two characters, and can't hold a backslash"
            )

    @cached_property
    def marks(self) -> list[str]:
        """All control tokens. Their ids follow the tokenizer's vocabulary, in this order."""
        role_tokens = [token for pair in self.roles.values() for token in pair]
        return list(dict.fromkeys([self.begin, *role_tokens, *self.other_role]))


@lean_scratch
def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    part_tokens: int = PART_TOKENS,
) -> DataFrame:
    """Encode (`conv_id`, `turn`, `role`, `text`) as `conv_id`, `part`, `input_ids` and `loss_mask`.

    A conversation produces one row (part 0) unless it is very long. Each turn is assigned to the
    window of `part_tokens` tokens in which it starts, and concatenating the parts in order gives
    the full conversation. Texts are never split or truncated.

    Text is escaped by doubling backslashes and inserting one after the first character of each
    control or special token. The tokenizer must be a byte-level BPE so that this is reversible.

    A null text or role is treated as empty. Rows are ordered by `turn` (nulls last), then by role
    and text hash. Duplicate rows are separate turns, and null ids form a single conversation. Empty
    input returns no rows, and other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(
        turns.sparkSession.sparkContext, tokenizer_path
    )
    bos_id = _ChatCodec(encoder_for(tokenizer_broadcast.value), template).ids[
        template.begin
    ]
    sort_keys = ["unnumbered", "turn", "role", "digest"]

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        codec = _ChatCodec(encoder_for(tokenizer_broadcast.value), template)
        for batch in tasks.rebatch_by_text_size(batches):
            assembled = codec.assemble(
                batch["role"].to_pylist(), batch["text"].to_pylist()
            )
            yield {name: batch[name] for name in ["conv_id", *sort_keys]} | assembled

    cleaned = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        coalesce("turn", lit(0)).alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
        xxhash64(sanitize_text()).alias("digest"),
    )
    schema = "ids array<int>, mask array<boolean>"
    encoded = tasks.map_batches(
        cleaned, encode_partition, schema, carry=["conv_id", *sort_keys]
    )
    encoded = materialize(encoded.withColumn("copy", monotonically_increasing_id()))

    conversations = Sequences.by_key(encoded, ["conv_id"], [*sort_keys, "copy"])
    with_offsets = conversations.scan(end=running_sum(size("ids"))).rows
    part = floor((col("end") - size("ids")) / part_tokens)
    parts = with_offsets.groupBy("conv_id", part.alias("part")).agg(
        collect_ordered(struct("ids", "mask"), ["end"]).alias("turns")
    )
    n_bos = (col("part") == 0).cast("int")
    return parts.select(
        "conv_id",
        "part",
        concat(array_repeat(lit(bos_id), n_bos), flatten("turns.ids")).alias(
            "input_ids"
        ),
        concat(array_repeat(lit(False), n_bos), flatten("turns.mask")).alias(
            "loss_mask"
        ),
    )


def decode_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Decode `format_chats` output using only its ids and masks, for inspection or auditing.

    Returns `conv_id`, `part`, the `formatted` text with control tokens and escapes, the original
    `turns` as (`role`, `text`), and the unescaped text selected by the loss mask as `learned`.
    """
    tokenizer_broadcast = broadcast_tokenizer(
        chats.sparkSession.sparkContext, tokenizer_path
    )

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        codec = _ChatCodec(encoder_for(tokenizer_broadcast.value), template)
        for batch in batches:
            rows = zip(batch["input_ids"], batch["loss_mask"])
            decoded = [
                codec.read(numbers(ids.values), numbers(mask.values))
                for ids, mask in rows
            ]
            columns = dict(zip(("formatted", "turns", "learned"), zip(*decoded)))
            yield {"conv_id": batch["conv_id"], "part": batch["part"]} | columns

    schema = (
        "formatted string, turns array<struct<role:string,text:string>>, learned string"
    )
    projected = chats.select("conv_id", "part", "input_ids", "loss_mask")
    return tasks.map_batches(
        projected, decode_partition, schema, carry=["conv_id", "part"]
    )


def compute_digests(decoded: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per `decode_chats` conversation, for source reconciliation.

    `turns_sha256` hashes each turn as role, newline, text, newline, and `loss_sha256` hashes the
    `learned` text. Hashing is order-dependent, so each conversation is streamed one part at a time.
    """

    def digest_partition(batches: Batches) -> Iterator[Columns]:
        rebatched = tasks.rebatch_by_text_size(batches, "transcript")
        parts = chain.from_iterable(batch.to_pylist() for batch in rebatched)
        rows = (
            (conv_id, *_digest_conversation(group))
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while chunk := list(islice(rows, _DIGEST_BATCH_SIZE)):
            yield dict(zip(["conv_id", *_DIGEST_COLUMNS], zip(*chunk)))

    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    parts = decoded.select(
        "conv_id",
        "part",
        "learned",
        array_join(lines, "").alias("transcript"),
        size("turns").alias("n_turns"),
        length("formatted").alias("formatted_chars"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _DIGEST_COLUMNS.items())
    return tasks.map_batches(sorted_parts, digest_partition, schema, carry=["conv_id"])


def _digest_conversation(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["learned"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["learned"])
        formatted_chars += part["formatted_chars"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


class _ChatCodec:
    """Encodes and decodes chat turns with a given template and tokenizer."""

    def __init__(self, encoder: Encoder, template: ChatTemplate):
        if not encoder.is_byte_level:
            raise ValueError(
                "chats need a byte-level tokenizer, whose ids keep every character"
            )
        self.encoder, self.template = encoder, template
        self.first_reserved = encoder.tokenizer.get_vocab_size()
        self.ids = {
            token: self.first_reserved + i for i, token in enumerate(template.marks)
        }
        special = [
            token.content
            for token in encoder.tokenizer.get_added_tokens_decoder().values()
        ]
        control_pattern = "|".join(map(re.escape, [*template.marks, *special]))
        self.needs_escape = re.compile(rf"\\|(?={control_pattern}).", re.DOTALL)

    def assemble(self, roles: list[str], texts: list[str]) -> Columns:
        """Build the `ids` and `mask` of each turn.

        A turn has five segments: delimiter, role name, delimiter, text and delimiter.
        """
        template = self.template
        names = ["" if role in template.roles else role for role in roles]
        delimiter_ids = np.array([self._marks_of(role) for role in roles])
        name_ids, name_offsets = self._encode(names)
        text_ids, text_offsets = self._encode(texts)

        lengths = np.zeros((len(roles), 5), np.int64)
        lengths[:, ::2] = delimiter_ids >= 0
        lengths[:, 1], lengths[:, 3] = np.diff(name_offsets), np.diff(text_offsets)
        offsets = tasks.lengths_to_offsets(lengths.ravel())
        starts = offsets[:-1].reshape(lengths.shape)

        ids = np.zeros(offsets[-1], np.int32)
        ids[starts[:, ::2][delimiter_ids >= 0]] = delimiter_ids[delimiter_ids >= 0]
        ids[tasks.concat_ranges(starts[:, 1], lengths[:, 1])] = name_ids
        ids[tasks.concat_ranges(starts[:, 3], lengths[:, 3])] = text_ids

        in_loss = np.array([role in template.learned_roles for role in roles])
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[starts[in_loss, 3]] += 1
        mask_deltas[starts[in_loss, 4] + template.learn_to_stop] -= 1
        return {
            "ids": pa.ListArray.from_arrays(offsets[::5], ids),
            "mask": pa.ListArray.from_arrays(
                offsets[::5], np.cumsum(mask_deltas[:-1]) > 0
            ),
        }

    def read(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> tuple[str, list[dict[str, str]], str]:
        segments = self._pieces(ids)
        role_by_token = {
            opening: role for role, (opening, _) in self.template.roles.items()
        }
        turns = []
        for (_, previous_text), (token, text) in zip(segments, segments[1:]):
            if token in role_by_token or token == self.template.other_role[1]:
                role = role_by_token.get(token, _unescape(previous_text))
                turns.append({"role": role, "text": _unescape(text)})
        loss_text = "".join(
            token + _unescape(text) for token, text in self._pieces(ids[mask])
        )
        return "".join(token + text for token, text in segments), turns, loss_text

    def _marks_of(self, role: str) -> list[int]:
        if role not in self.template.roles:
            return [self.ids[token] for token in self.template.other_role]
        opening, closing = self.template.roles[role]
        return [self.ids[opening], -1, self.ids[closing]]

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        escaped = [self.needs_escape.sub(r"\g<0>\\", text) for text in texts]
        return self.encoder.encode(pa.array(escaped, pa.large_string()))

    def _pieces(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode ids into (control token, following text) pairs, starting with ("", leading text)."""
        prefix, *segments = np.split(ids, np.flatnonzero(ids >= self.first_reserved))
        return [("", self.encoder.decode(prefix))] + [
            (
                self.template.marks[segment[0] - self.first_reserved],
                self.encoder.decode(segment[1:]),
            )
            for segment in segments
        ]


def _unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)
