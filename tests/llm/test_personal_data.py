"""Personal data next to other numbers.  All numbers and addresses are made up for the tests."""

from __future__ import annotations

import pytest

from viroscope.llm.pseudonyms import Permutation, replace

PERMUTE = Permutation(b"a key for tests")
CARD = "4111111111111111"


@pytest.mark.parametrize("after", [" 12/27", " 97.51.17.173", " 2024-05-06", " 12", "-1234567", ", paid"])
def test_a_card_has_one_pseudonym_whatever_follows(after):
    alone, _ = replace(CARD, PERMUTE)
    new, found = replace(CARD + after, PERMUTE)
    assert new.startswith(alone) and found["card"] == 1 and "account" not in found
    assert "51.17.173" not in new and "2024-05-06" not in new
    assert replace(new, PERMUTE, back=True)[0] == CARD + after


@pytest.mark.parametrize("number", ["1234567890123", "555-123-4567"])
def test_numbers_leave_a_following_address_whole(number):
    new, found = replace(number + " 197.51.17.173", PERMUTE)
    assert found["ip"] == 1 and sum(found.values()) == 2 and number not in new


@pytest.mark.parametrize("number", ["+44 20 7946 0958", "+33 1 23 45 67 89", "+49 30 901820", "+34 912 345 678",
                                    "+1 (415) 555-2671", "+353 1 234 5678"])
@pytest.mark.parametrize("after", [".", " 12/27", " 97.51.17.173"])
def test_phone_numbers_of_any_country(number, after):
    new, found = replace(f"call {number}{after}", PERMUTE)
    assert found["phone"] == 1 and number not in new and new.startswith("call " + number.split()[0])
    assert "51.17.173" not in new
    assert replace(new, PERMUTE, back=True)[0] == f"call {number}{after}"


def test_groupings_of_a_phone_number_have_one_pseudonym():
    new = [replace(text, PERMUTE)[0] for text in ("+442079460958", "+44 20 7946 0958", "+44 207 946 0958")]
    assert len({"".join(filter(str.isdigit, text)) for text in new}) == 1


def test_identity_numbers():
    new, found = replace("number 123-45-6789.", PERMUTE)
    assert found == {"account": 1} and "123-45-6789" not in new and new[10] == "-" and new[13] == "-"
    assert replace(new, PERMUTE, back=True)[0] == "number 123-45-6789."


def test_addresses_keep_their_own_pseudonyms():
    names = [f"{a}{b}" for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in "abcdefghijklmnopqrstuvwxyz"]
    texts = [f"{name}@example.com" for name in [*names, *map(str.lower, names), "John.Doe", "rené", "müller.anna"]]
    new = [replace(text, PERMUTE)[0] for text in texts]
    assert len(set(new)) == len(texts) and [replace(text, PERMUTE, back=True)[0] for text in new] == texts
    assert not new[-1].startswith("mü") or new[-1][2:6] != "ller"


@pytest.mark.parametrize("data, kind", [("020 7946 0958", "phone"), ("01 23 45 67 89", "phone"), ("2001:db8::8a2e:370:7334", "ip"),
                                        ("fe80:1:2:3:4:5:6:7", "ip")])
def test_national_numbers_and_long_addresses(data, kind):
    new, found = replace(f"see {data}, now", PERMUTE)
    assert found == {kind: 1} and data not in new and replace(new, PERMUTE, back=True)[0] == f"see {data}, now"


@pytest.mark.parametrize("text", ["at 12:34:56 or 1:2", "std::vector a::b", "00 12 34", "0 100 200 300"])
def test_clean_text_stays(text):
    assert replace(text, PERMUTE) == (text, {})
