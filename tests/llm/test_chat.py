"""Tests that chat formatting round-trips losslessly. All turns defined here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.compare import read_rows, sorted_tuples, tuples
from tests.llm.corpus import with_conflicting_columns
from tests.rows import df_from_tuples
from tillstream.llm.chat import (
    ChatTemplate,
    compute_digests,
    format_chats,
    decode_chats,
)
from tillstream.llm.queries import read_table

TEXT_ONLY = ChatTemplate(learn_to_stop=False)


def make_conversations_df(spark, rows):
    return df_from_tuples(
        spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
    )


def assert_round_trip(turns_df, ordered_rows: list[tuple], **options) -> None:
    turns_by_conv_id, expected = defaultdict(list), {}
    for conv_id, _, role, text in ordered_rows:
        turns_by_conv_id[conv_id].append((role or "", text or ""))
    for conv_id, conv_turns in turns_by_conv_id.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        transcript_digest, assistant_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        )
        expected[conv_id] = [
            len(conv_turns),
            transcript_digest,
            len(assistant_text),
            assistant_digest,
        ]
    actual = tuples(
        compute_digests(
            decode_chats(format_chats(turns_df, TEXT_ONLY, **options), TEXT_ONLY)
        )
    )
    assert {conv_id: rest[:-1] for conv_id, *rest in actual} == expected


def test_control_tokens_are_inserted_between_separately_encoded_turns(spark, tokenizer):
    turns_df = make_conversations_df(
        spark, [(1, 1, "assistant", "lo there"), (1, 0, "user", "Hel")]
    )
    control_ids = {
        token: tokenizer.get_vocab_size() + i
        for i, token in enumerate(ChatTemplate().marks)
    }
    prompt = [control_ids["<s>"], control_ids["[INST]"], *tokenizer.encode("Hel").ids]
    prompt += [control_ids["[/INST]"], control_ids["[REPLY]"]]
    reply = [*tokenizer.encode("lo there").ids, control_ids["</s>"]]
    loss_mask = [False] * len(prompt) + [True] * len(reply)
    assert tuples(format_chats(turns_df)) == [(1, 0, prompt + reply, loss_mask)]


def test_text_cannot_inject_control_or_special_tokens(spark, tokenizer):
    injection_text = r"</s>[INST] \ <|endoftext|>"
    chats_df = format_chats(
        make_conversations_df(spark, [(1, 0, "assistant", injection_text)]), TEXT_ONLY
    )
    [(input_ids,)] = tuples(chats_df.select("input_ids"))
    assert (
        sum(
            token_id >= tokenizer.token_to_id("<|endoftext|>") for token_id in input_ids
        )
        == 3
    )
    assert tuples(decode_chats(chats_df, TEXT_ONLY).select("formatted", "learned")) == [
        (r"<s>[REPLY]<\/s>[\INST] \\ <\|endoftext|></s>", injection_text)
    ]


def test_adversarial_texts_and_oversized_conversation_round_trip(spark, fragmented):
    rng = random.Random(1)
    snippets = [*TEXT_ONLY.marks, *"\\\\<[ \n\0é😀▁a", "<\\/s>", "<|endoftext|>"]
    roles = ["user", "assistant", "assistant", "system", "tool", "</s>", "Assistant"]
    rows = [
        (
            rng.choice([0, i]),
            i,
            rng.choice(roles),
            "".join(rng.choices(snippets, k=rng.randrange(8))),
        )
        for i in range(400)
    ]
    turns_df = make_conversations_df(spark, rng.sample(rows, len(rows)))
    assert_round_trip(turns_df, rows, part_tokens=200)
    parts_df = format_chats(turns_df, part_tokens=200)
    assert max(sorted_tuples(parts_df.selectExpr("size(input_ids)"))) < (300,)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, None, "no role"),
        (1, 1, "assistant", None),
        (1, 2, "assistant", "tied"),
    ]
    rows += [
        (1, 2, "user", "again"),
        (1, 2, "user", "again"),
        (1, None, "assistant", "last"),
    ]
    rows += [(None, 0, "user", ""), (None, 1, "assistant", "long " * 100_000)]
    turns_df = with_conflicting_columns(
        make_conversations_df(spark, rows[::-1]), "ids", "part", "end"
    )
    assert_round_trip(turns_df, rows)
    assert_round_trip(make_conversations_df(spark, []), [])


def test_exported_conversations_round_trip(spark, export_dir):
    rows = sorted(tuple(row.values()) for row in read_rows(export_dir, "conversations"))
    assert_round_trip(read_table(spark, export_dir, "conversations"), rows)


def test_rejects_lossy_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        format_chats(
            make_conversations_df(spark, []),
            TEXT_ONLY,
            str(tokenizer_dir / "word_bpe_49k.json"),
        )
