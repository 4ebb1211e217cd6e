"""The whole pipeline, and numbers that run into other digits. All texts here are made up for the tests."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from tagtrail.llm import byte_bpe, personal_data

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("card 4111 1111 1111 1111 12/26", "card <CARD_NUMBER> 12/26"),
        ("pay 7 4111-1111-1111-1111 now", "pay 7 <CARD_NUMBER> now"),
        ("1 378282246310005 2", "1 <CARD_NUMBER> 2"),
        ("+49 30 1234567 2024-01-05", "<PHONE_NUMBER> 2024-01-05"),
        ("+1 (212) 555 0100 5550 1234", "<PHONE_NUMBER> 1234"),
        ("numbers 4111 1111 1111 1112 12 and 1 2 3 4 5 6 7 8 9 10 11 12", None),
    ],
)
def test_numbers_beside_other_digits(text, redacted):
    assert personal_data.redact(text) == (redacted or text)


def test_pipeline_keeps_clean_texts_and_no_personal_data(spark, tmp_path):
    rnd = random.Random(6)

    def prose():
        return " ".join("".join(rnd.choices("aeioubcdrst", k=rnd.randint(3, 9))) for _ in range(60))

    secret = "Pay with card 4111 1111 1111 1111 12/26 or call +49 30 1234567 2024-01-05, a@example.org."
    texts = [f"{prose()} {secret}" if i % 3 == 0 else prose() for i in range(30)]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[1], "en", "s1", 1), (101, "too short", None, None, None), (102, None, None, "s0", None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(RANKS))
    left = {r.doc_id: coder.decode(np.frombuffer(r.ids, "<u4").tobytes()).decode() for r in tokens}
    assert {1, 100} & left.keys() and not {1, 100} <= left.keys()
    assert not {101, 102} & left.keys()
    assert len(left) >= 20
    for doc_id, text in left.items():
        assert not any(part in text for part in ("4111", "1234567", "@example")), text
        if doc_id % 3 and doc_id < 100:
            assert text == texts[doc_id]
