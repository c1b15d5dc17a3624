"""Comparisons of neighbourhoods on the hand-made data, and laws on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hoodlens import schemas
from hoodlens.operators import areas
from hoodlens.plans import jobs
from tests import fixtures


def test_tree_map_of_the_hand_made_neighbourhood(spark):
    listings = fixtures.business(spark).union(spark.createDataFrame(
        # Made up: no city, the same id twice, and no labels.
        [("b6", "Lone Bar", "6 Ash St", None, "NV", "89101", None, None, None, 1, " ,")] * 2, schemas.BUSINESS))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in areas.neighborhood_tree_map(listings, fixtures.inspection(spark)).collect()}
    assert got == {
        (0, None, None, None): (5, 3.625, 3, 6.0),
        (1, "las vegas", None, None): (3, 4.0, 2, 9.0), (1, "henderson", None, None): (1, 2.5, 1, 0.0),
        (1, None, None, None): (1, None, 0, None),
        (2, "las vegas", "89101", None): (3, 4.0, 2, 9.0), (2, "henderson", "89002", None): (1, 2.5, 1, 0.0),
        (2, None, "89101", None): (1, None, 0, None),
        (3, "las vegas", "89101", "restaurants"): (2, 3.5, 2, 9.0), (3, "las vegas", "89101", "bars"): (1, 4.0, 1, 3.0),
        (3, "henderson", "89002", "bars"): (1, 2.5, 1, 0.0), (3, "henderson", "89002", "nail salons"): (1, 2.5, 1, 0.0)}


def test_children_sum_to_their_parents(spark, sf_small):
    tree = jobs.neighborhood_tree_map(spark, sf_small).cache()
    sums = [r.n for r in tree.where("level < 3").groupBy("level").agg(F.sum("businesses").alias("n")).collect()]
    assert len(sums) == 3 and len(set(sums)) == 1


def test_ranking_counts_who_is_worse(spark):
    business, inspection = fixtures.business(spark), fixtures.inspection(spark)
    rank = lambda **weights: {r.city: (r.score, r["rank"]) for r in areas.rank_neighborhoods(
        business, inspection, weights=dict.fromkeys(areas.MEASURES, 0) | weights).collect()}
    # Las Vegas has restaurants and better stars; Henderson a salon and fewer demerits; bars are equal.
    assert rank(restaurant_count=1, avg_stars=2) == {"las vegas": (3, 1), "henderson": (0, 2)}
    assert rank(salon_count=1, avg_demerits=5) == {"las vegas": (0, 2), "henderson": (6, 1)}
    assert rank(bar_count=7) == {"las vegas": (0, 1), "henderson": (0, 1)}
    for wrong in ({"bar_count": -1}, {"bars": 1}, {"bar_count": 0.5}):
        with pytest.raises(ValueError):
            areas.rank_neighborhoods(business, inspection, weights=wrong)


def test_ranks_do_not_change_with_all_weights(spark, sf_small):
    ranks = [sorted(map(tuple, jobs.rank_neighborhoods(spark, sf_small, weights=dict.fromkeys(areas.MEASURES, w))
                        .select(F.to_json(F.struct("city", "postal_code")), "rank").collect())) for w in (1, 3)]
    assert ranks[0] == ranks[1] and len(ranks[0]) > 5


def test_similar_areas_with_ties_and_other_states(spark):
    mixes = {("NV ", "89101-22"): ["A, b", "a"], ("nv", "89102"): ["a"], ("nv", "89103"): ["A"], ("nv", "89104"): ["c"],
             ("AZ", "85001"): ["b"], ("nv", " "): ["a"], (None, "89105"): ["a"]}
    rows = [(f"{state}{zip_code}{i}", "n", "a", "c", state, zip_code, None, None, 1.0, 1, labels)
            for (state, zip_code), places in mixes.items() for i, labels in enumerate(places)]
    got = areas.similar_neighborhoods(spark.createDataFrame(rows + rows[:3], schemas.BUSINESS), k=2).collect()
    assert sorted(map(tuple, got)) == [
        ("az", "85001", 1, "89101", 0.447214), ("nv", "89101", 1, "89102", 0.894427), ("nv", "89101", 2, "89103", 0.894427),
        ("nv", "89102", 1, "89103", 1.0), ("nv", "89102", 2, "89101", 0.894427),
        ("nv", "89103", 1, "89102", 1.0), ("nv", "89103", 2, "89101", 0.894427)]
