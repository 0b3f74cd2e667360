"""Very long white space, and address filters without anything to learn from."""

from __future__ import annotations

import random

from voltline.llm import byte_pairs, url_filter


def test_long_white_space_encodes_like_any_other():
    codec = byte_pairs.TreeCodec(byte_pairs.read_ranks())
    for text in (" " * 3_000_000 + "a", "a" + " " * 3_000_000, "b\n" + " \n" * 500_000 + " é"):
        ids = codec.encode(text)
        assert codec.decode(ids) == text.encode()
    small, rng = byte_pairs.TreeCodec(byte_pairs.read_ranks(), leaf=5000), random.Random(5)
    for _ in range(40):
        text = "".join(rng.choice(["word", "é", "!", "\t", " "]) + rng.choice([" ", "\n", "　"]) * rng.choice([1, 2, 10_000, 10_001, 15_000])
                       for _ in range(rng.randint(1, 4))) + rng.choice(["", "end", "\n", "'s"])
        assert small.encode(text).tolist() == small.flat.encode_ordinary(text)


def test_pages_are_allowed_without_training_rows_and_follow_a_labelled_table(spark):
    pages = spark.createDataFrame([(i, f"https://{'pills' if i % 2 else 'museum'}{i}.org/p") for i in range(20)] + [(90, None)], "page_id long, url string")
    assert {r.verdict for r in url_filter.judge_urls(pages).collect()} == {"allow"}
    labelled = spark.createDataFrame([(f"https://{a}{i}.info/x", a == "pills") for i in range(50) for a in ("pills", "museum")], "url string, blocked boolean")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, labelled).collect()}
    assert all(found[i] == ("block" if i % 2 else "allow") for i in range(20))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
