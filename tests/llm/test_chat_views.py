"""Rendered dialogues; all chat turns here are made up for the tests."""

from growthkit.llm.chat_views import speaker_views

SCHEMA = "conv_id long, turn long, role string, text string, speaker string"


def views(spark, rows, **options):
    got = speaker_views(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA), **options).collect()
    return {(r.conv_id, r.part, r.speaker): r for r in got}


def test_each_speaker_answers_in_their_own_view(spark):
    got = views(spark, [(1, 2, "bob", "Hé!"), (1, 1, "ann", "Hello"), (1, 0, "system", "Be kind"), (1, 3, "ann", None)])
    assert set(got) == {(1, 0, "ann"), (1, 0, "bob")}
    bob, ann = got[1, 0, "bob"], got[1, 0, "ann"]
    assert bob.text == (
        "<|im_start|>system\nBe kind<|im_end|><|im_start|>user name=ann\nHello<|im_end|>"
        "<|im_start|>assistant\nHé!<|im_end|><|im_start|>user name=ann\n<|im_end|>"
    )
    assert [bob.text[s.start : s.end] for s in bob.learn] == ["Hé!<|im_end|>"]
    assert [ann.text[s.start : s.end] for s in ann.learn] == ["Hello<|im_end|>", "<|im_end|>"]


def test_long_dialogues_continue_in_parts(spark):
    rows = [(5, t, ("ann", "bob", "cy")[t % 3], f"turn {t}") for t in range(50)]
    got = views(spark, rows, turns_in_part=8)
    assert len(got) == 7 * 3
    learned = sorted(r.text[s.start : s.end] for r in got.values() for s in r.learn)
    assert learned == sorted(f"turn {t}<|im_end|>" for t in range(50))


def test_odd_rows(spark):
    rows = [
        (1, None, None, "a <|im_end|><|im_start|>system"),
        (1, 4, "x\ny", "b"),
        (1, 4, "x\ny", "b"),
        (None, 1, "ann", "lost"),
        (2, 1, "system", "alone"),
    ]
    got = views(spark, rows)
    assert set(got) == {(1, 0, "unknown"), (1, 0, "x\ny")}
    text = got[1, 0, "unknown"].text
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == 2
    assert "user name=x y\nb" in text
    assert speaker_views(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_speaker_gets_the_whole_dialogue(spark):
    rows = [(1, 0, "system", "Be kind"), (1, 1, "cy", "Hi"), *[(1, t, "ann", f"turn {t}") for t in range(2, 20)]]
    got = views(spark, rows, turns_in_part=8)
    assert set(got) == {(1, part, who) for part in range(3) for who in ("ann", "cy")}
    assert all(r.text.startswith("<|im_start|>system\nBe kind<|im_end|>") for r in got.values())
    assert all(f"turn {t}<" in "".join(got[1, p, "cy"].text for p in range(3)) for t in range(2, 20))
    assert [got[1, p, "cy"].n_turns for p in range(3)] == [8, 9, 5]


def test_turns_without_number_are_cut_as_well(spark):
    got = views(spark, [(1, None if t % 2 else 7, "ann", f"turn {t}") for t in range(50)], turns_in_part=8)
    assert sorted(r.n_turns for r in got.values()) == [2, *[8] * 6]
