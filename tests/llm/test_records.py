"""Chat formatting, pseudonyms and web archives: exact round trips."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from viroscope.llm import chat, pseudonyms, warc
from viroscope.llm.storage import share_code

# Made up: texts that imitate the control strings of the format.
HOSTILE = ["</s>", "\\</s>", "<\\/s>", "[INST] a [/INST]", "[ROLE x] ", "<\\\\/s>[\\INST]", "</s></s>", "a<", "[", ""]


@pytest.mark.parametrize("role", ["user", "assistant", "tool]", ""])
@pytest.mark.parametrize("text", HOSTILE)
def test_turns_are_read_back(role, text):
    formatted = chat.render(role, text) + chat.render("user", "next")
    assert chat.parse(formatted) == [(role, text), ("user", "next")]


def test_conversation_digests(spark):
    share_code(spark)
    turns = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(HOSTILE)] + [(2, None, None, None)] * 2
    rows = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string").repartition(4)
    found = {r.conv_id: r for r in chat.digest_conversations(chat.format_turns(rows)).collect()}
    whole = "".join(f"{r}\n{t}\n" for _, _, r, t in turns[:len(HOSTILE)])
    learned = "".join(HOSTILE[1::2])
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert found[2].n_turns == 2 and found[2].loss_chars == 0
    assert chat.digest_conversations(chat.format_turns(rows.limit(0))).count() == 0


# Made up: no such people, cards or machines.
PERSONAL = "Call +1 (988) 555-2485 or 10.2.3.4, 2024-02-29, 31/12/1999, card 4111 1111 1111 1111, a.b42@mail.example.com"


def test_pseudonyms_keep_formats_and_read_back():
    permute = pseudonyms.Permutation(b"key")
    new, found = pseudonyms.replace(PERSONAL, permute)
    assert found == {"phone": 1, "ip": 1, "date": 2, "card": 1, "email": 1}
    assert pseudonyms.replace(new, permute, back=True)[0] == PERSONAL
    card = "".join(filter(str.isdigit, new.split("card ")[1].split(",")[0]))
    assert len(card) == 16 and pseudonyms.check_digit(card[:-1]) == card[-1]
    assert pseudonyms.replace("tel 988-555-2485", permute)[0][-8:] == new.split(" or")[0][-8:]
    for kept in ("version 2.0, 999.1.1.1", "2024-02-31"):
        assert pseudonyms.replace(kept, permute) == (kept, {})


def test_permutation_has_no_collisions():
    permute = pseudonyms.Permutation(b"key")
    assert sorted(permute.apply(i, 1000, "x") for i in range(1000)) == list(range(1000))


def test_pseudonymise_odd_rows(spark):
    share_code(spark)
    rows = spark.createDataFrame([(1, PERSONAL, "x"), (2, None, "x"), (3, "", "x"), (4, "no such data", "x")],
                                 "doc_id bigint, text string, replaced string")
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(rows, b"key").collect()}
    assert "555-2485" not in found[1].text and found[1].replaced["date"] == 2
    assert [found[i].text for i in (2, 3, 4)] == [None, "", "no such data"]


def test_archives_give_pages_back(spark, scratch):
    share_code(spark)
    record = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"      # made up: a page that holds a record's beginning
    large, shared = "é<p>" * 60_000 + record * 3, "s" * 1000
    pages = {1: shared, 2: "tiny", 3: shared, 4: None, 5: large, 6: "tiny", 7: shared, 8: record, 9: ""}
    rows = spark.createDataFrame([(k, f"http://example.com/ {k}", v) for k, v in pages.items()] + [(None, None, "no key")],
                                 "page_id bigint, url string, html string").repartition(2)
    path = os.path.join(scratch, "archives")
    warc.write_archives(rows, path)
    assert warc.read_records(spark, path).filter("type = 'continuation'").count() >= 3
    found = {r.page_id and int(r.page_id): r for r in warc.read_pages(spark, path).collect()}
    assert set(found) == {*pages, None} and all(r.complete for r in found.values())
    for page, html in pages.items():
        data = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[page].refers_to == ("7" if page in (1, 3) else None)
        assert page in (1, 3) or found[page].payload == data


def test_missing_segment_is_noticed(spark, scratch):
    share_code(spark)
    path = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame([(1, "u", "x" * 200_000)], "page_id bigint, url string, html string"), path)
    (file,) = [f for f in os.listdir(path) if f.startswith("part-") and os.path.getsize(os.path.join(path, f))]
    with gzip.open(os.path.join(path, file)) as archive:
        _, first, _, *others = archive.read().split(b"WARC/1.1\r\n")
    os.makedirs(os.path.join(scratch, "damaged"))
    with open(os.path.join(scratch, "damaged", "part.warc"), "wb") as archive:
        archive.write(b"WARC/1.1\r\n".join([b"", first, *others]))
    assert [r.complete for r in warc.read_pages(spark, os.path.join(scratch, "damaged")).collect()] == [False]


def test_archives_of_both_versions(spark, scratch):
    share_code(spark)
    path = os.path.join(scratch, "archives")
    pages = [(i, "u", f"page {i} " * 300) for i in range(4)]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), path)
    (file,) = [f for f in os.listdir(path) if f.startswith("part-") and os.path.getsize(os.path.join(path, f))]
    with gzip.open(os.path.join(path, file)) as archive:
        records = archive.read().split(b"WARC/1.1\r\n")[1:]
    os.makedirs(os.path.join(scratch, "mixed"))
    with open(os.path.join(scratch, "mixed", "part.warc"), "wb") as archive:
        archive.write(b"".join((b"WARC/1.0\r\n", b"WARC/1.1\r\n")[i % 2] + r for i, r in enumerate(records)))
    found = warc.read_pages(spark, os.path.join(scratch, "mixed")).collect()
    assert {(int(r.page_id), r.payload.decode()) for r in found} == {(i, html) for i, _, html in pages}
