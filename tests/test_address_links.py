"""Addresses of one property against comparing all pairs, on made-up addresses."""

import random
import re
from itertools import combinations

from listing_risk.operators.address_links import edits, link_addresses, spelling_edits


def linked(spark, addresses):
    found = link_addresses(spark.createDataFrame([(a, "x") for a in addresses], "address string, code string")).collect()
    assert len(found) == len({r.address for r in found})
    return {r.address: r.property_id for r in found}


def test_spellings_of_one_property(spark):
    same = ["#12 - 3 Mill St, Ashbrook, Ontario N3C 1A1", "Unit 12 - 3 MILL STREET, ASHBROOK, ONTARIO N3C1A1, CANADA", "12-3 Mil Street\nAshbrook, ON n3c 1a1"]
    others = ["#12 - 3 Mill St, Ashbrook, Ontario N3C 1A2", "#12 - 4 Mill St, Ashbrook, Ontario N3C 1A1", "12 - 3 Water St, Ashbrook, Ontario N3C 1A1", "3 Mill St", "3 Mill Street", ""]
    found = linked(spark, [*same, *others, *same, None])
    assert len({found[a] for a in same}) == 1
    assert len({found[a] for a in [same[0], *others]}) == 1 + len(others)


def test_equals_comparing_all_pairs(spark):
    chance = random.Random(5)
    streets = ["Mill St", "Water Rd", "Old Mill Rd", "Fox Ave"]
    addresses = set()
    for _ in range(250):
        street = [*chance.choice(streets)]
        for _ in range(chance.randint(0, 2)):
            street[chance.randrange(len(street))] = chance.choice("aeim ")
        addresses.add(f"{chance.randint(1, 3)} {''.join(street)}, Town, ON N3C 1A{chance.randint(1, 2)}")
    found = linked(spark, addresses)

    def parts(address):
        numbers = tuple(re.findall(r"\d+", address[:-7])), address[-7:]
        return numbers, " ".join(re.findall(r"[a-z]+", address[:-7].lower()))

    group = {a: a for a in addresses}
    for one, other in combinations(addresses, 2):
        (numbers, words), (other_numbers, other_words) = parts(one), parts(other)
        if numbers == other_numbers and spelling_edits(words, other_words) <= 2:
            old, new = group[one], group[other]
            group = {a: new if g == old else g for a, g in group.items()}
    for one, other in combinations(addresses, 2):
        assert (found[one] == found[other]) == (group[one] == group[other])


def test_edits():
    assert [edits(*pair) for pair in [("", ""), ("", "ab"), ("abc", "abc"), ("water", "watr"), ("mill", "hill"), ("kitten", "sitting")]] == [0, 2, 0, 1, 1, 3]
    assert spelling_edits("mill st town on", "mill street town ontario") == 0 and spelling_edits("old mill crs", "old mill cres") == 1
