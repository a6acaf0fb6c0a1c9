"""Tests that evaluate models against simple baselines on held-out data."""

from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pandas as pd
import pytest

from citeloom.models.peer_groups import cluster_by_field_profile
from citeloom.plans import predictions
from citeloom.plans.shared_sql import (
    COAUTHORS,
    PAPER_FIELDS,
    PAPER_INSTITUTIONS,
    PAPER_YEARS,
)
from tests.helpers import to_multiset, make_df, neighbor_sets, rows, settings, sql


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def k_means_cost(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> float:
    def compute_squared_distances(centroids: list) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids = [rng.choice(points)]
    while len(centroids) < num_clusters:
        min_sq_distances = compute_squared_distances(centroids).min(axis=1)
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
    for _ in range(40):
        assignments = compute_squared_distances(centroids).argmin(axis=1)
        centroids = [
            points[assignments == cluster].mean(axis=0) for cluster in set(assignments)
        ]
    return compute_squared_distances(centroids).min(axis=1).sum()


def test_patent_model_auc_and_brier_score_on_held_out_papers(spark, larger_sample_dir):
    scored = predictions.patent_citation_model(spark, larger_sample_dir).toPandas()
    query = "SELECT paperid, coalesce(max(citation_count), 0) AS cited FROM papers GROUP BY ALL"
    labeled = scored.dropna().merge(sql(larger_sample_dir, query).df())
    test_df = labeled[labeled.is_held_out]
    train_df = labeled[~labeled.is_held_out]
    labels = test_df.patent_cited.astype(bool)
    assert scored.probability.between(0, 1).all()
    assert (
        area_under_curve(test_df.probability, labels)
        > area_under_curve(test_df.cited, labels) - 0.02
    )
    baseline_brier_score = ((train_df.patent_cited.mean() - labels) ** 2).mean()
    assert ((test_df.probability - labels) ** 2).mean() < baseline_brier_score


def test_patent_model_ignores_held_out_labels(spark, make_corpus):
    patent_counts = {"W10": 5, "W13": 0, "W14": None}
    papers = [
        {"paperid": p, "patent_count": n, "is_retracted": False}
        for p, n in patent_counts.items()
    ]
    scored = predictions.patent_citation_model(spark, make_corpus(papers=papers))
    assert rows(scored) == to_multiset(
        [
            ("W10", True, True, 0.0),
            ("W13", False, False, 0.0),
            ("W14", False, None, 0.0),
        ]
    )


def test_recommendations_match_or_beat_common_neighbors_baseline(spark, sample_dir):
    query = f"""
        WITH {COAUTHORS}, {PAPER_YEARS}
        SELECT source, target, min(year) FROM pairs JOIN paper_years USING (paperid) GROUP BY ALL"""
    links = sql(sample_dir, query).fetchall()
    train_neighbors = neighbor_sets(link for link in links if link[2] <= 2022)
    test_neighbors = neighbor_sets(
        (a, b)
        for a, b, year in links
        if year > 2022 and {a, b} <= train_neighbors.keys()
    )
    recommendations = defaultdict(set)
    for row in predictions.collaborator_recommendations(spark, sample_dir).collect():
        assert row.candidate_id in train_neighbors
        assert row.candidate_id not in train_neighbors[row.authorid] | {row.authorid}
        recommendations[row.authorid].add(row.candidate_id)

    def recommend_by_common_neighbors(author: str) -> set[str]:
        excluded = train_neighbors[author] | {author}
        common_counts = Counter(
            candidate
            for coauthor in train_neighbors[author]
            for candidate in train_neighbors[coauthor] - excluded
        )
        return set(
            sorted(
                common_counts,
                key=lambda candidate: (-common_counts[candidate], candidate),
            )[:5]
        )

    hits = sum(
        bool(coauthors & recommendations[author])
        for author, coauthors in test_neighbors.items()
    )
    baseline_hits = sum(
        bool(coauthors & recommend_by_common_neighbors(author))
        for author, coauthors in test_neighbors.items()
    )
    assert hits >= baseline_hits > 0


def test_field_inference_beats_majority_class_baseline(spark, sample_dir):
    labels = set(sql(sample_dir, f"WITH {PAPER_FIELDS} FROM paper_fields").fetchall())
    ((majority_field, _),) = Counter(field for _, field in labels).most_common(1)
    test_rows = (
        predictions.missing_field_inference(spark, sample_dir)
        .where("is_test")
        .collect()
    )
    errors = sum(
        (row.paperid, row.predicted_fieldid) not in labels for row in test_rows
    )
    assert errors < 0.3 * sum(
        (row.paperid, majority_field) not in labels for row in test_rows
    )


def test_field_inference_does_not_leak_held_out_labels(spark, make_corpus):
    data_dir = make_corpus(
        papers=[(paper,) for paper in ("W1", "W10", "W20", "W5", "W6", "W6", None)],
        paperfields=[("W1", "rare"), ("W2", "usual"), ("W3", "usual"), ("W5", None)]
        + [(paper, "hidden") for paper in ("W10", "W20", "W30")],
        paperrefs=[("W10", "W20"), ("W5", "W10"), ("W1", "W5"), (None, "W6")],
        author_papers=[
            ("A", None, "W6"),
            ("A", None, "W1"),
            ("B", "", "W10"),
            ("B", "", "W20"),
        ],
    )
    held_out = [("W10", True, "usual"), ("W20", True, "usual")]
    unlabeled = [("W5", False, "rare"), ("W6", False, "rare")]
    assert rows(predictions.missing_field_inference(spark, data_dir)) == to_multiset(
        held_out + unlabeled
    )


def test_institution_inference_is_accurate_on_held_out_mentions(spark, sample_dir):
    query = (
        "SELECT paperid, raw_affiliation, institutionid FROM paper_author_affiliation"
    )
    labels = set(sql(sample_dir, query).fetchall())
    test_df = predictions.missing_institution_inference(spark, sample_dir).where(
        "is_test"
    )
    assert (
        mean(tuple(row) in labels for row in test_df.drop("is_test").collect()) > 0.95
    )


def test_unseen_affiliations_fall_back_to_partial_match_then_majority_class(
    spark, make_corpus
):
    train_rows = [
        ("W1", "I1", "Physics, Ash Univ."),
        ("W2", "I2", "Physics, Elm"),
        ("W3", "I2", "Elm"),
    ]
    inference_rows = [
        ("W4", None, "PHYSICS, ash univ"),
        ("W10", "hidden", "Oak"),
        ("W5", None, ""),
    ]
    mentions = [
        (paper, label, None, text) for paper, label, text in train_rows + inference_rows
    ]
    data_dir = make_corpus(
        paper_author_affiliation=[*mentions, ("W6", None, None, None)]
    )
    expected = [("W4", "PHYSICS, ash univ", False, "I1")]
    expected += [("W10", "Oak", True, "I2"), ("W5", "", False, "I2")]
    assert rows(
        predictions.missing_institution_inference(spark, data_dir)
    ) == to_multiset(expected)


@pytest.mark.parametrize("corpus", ["odd_dir", "sample_dir"])
def test_peer_groups_have_low_k_means_cost_and_are_deterministic(
    request, spark, corpus
):
    data_dir = request.getfixturevalue(corpus)
    query = f"""
        WITH {PAPER_FIELDS}, {PAPER_INSTITUTIONS}
        FROM paper_institutions JOIN paper_fields USING (paperid)"""
    joined_df = sql(data_dir, query).df()
    profiles = pd.crosstab(
        joined_df.institutionid, joined_df.fieldid, normalize="index"
    )
    result = predictions.institution_peer_groups(spark, data_dir).collect()
    result_df = (
        pd.DataFrame(row.asDict() for row in result)
        .set_index("institutionid")
        .sort_index()
    )

    centroids = profiles.groupby(result_df.peer_group).transform("mean")
    assert list(result_df.distance) == pytest.approx(
        list(((profiles - centroids) ** 2).sum(axis=1))
    )
    assert list(result_df.paper_count) == list(
        joined_df.groupby("institutionid").paperid.nunique()
    )
    assert result_df.peer_group.between(1, 8).all()
    rng = np.random.default_rng(0)
    best_cost = min(k_means_cost(profiles.to_numpy(), 8, rng) for _ in range(10))
    assert result_df.distance.sum() <= 1.15 * best_cost
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert rows(
            predictions.institution_peer_groups(spark, data_dir)
        ) == to_multiset(result)


def test_fewer_distinct_profiles_than_clusters(spark, make_corpus):
    data_dir = make_corpus(
        paper_author_affiliation=[
            ("W1", "I1"),
            ("W1", "I3"),
            ("W2", "I2"),
            ("W3", "I4"),
        ],
        paperfields=[("W1", "C1"), ("W2", "C1"), ("W2", "C2")],
    )
    groups = predictions.institution_peer_groups(spark, data_dir)
    assert rows(groups) == to_multiset(
        [("I1", 1, 1, 0.0), ("I2", 1, 2, 0.0), ("I3", 1, 1, 0.0)]
    )


def test_each_field_is_encoded_as_separate_feature(spark):
    counts = [
        (f"I{n}", f"C{n % 2}-{field}", 1) for n in range(4) for field in range(3000)
    ]
    counts += [("I4", "C1", 9), ("I4", "rare", 1), ("I5", "C1", 9), ("I5", "rarer", 1)]
    field_counts = make_df(
        spark, "institutionid string, fieldid string, count bigint", counts
    )
    groups = sorted(
        cluster_by_field_profile(field_counts, groups=4, restarts=2).collect()
    )
    assert [row.peer_group for row in groups] == [1, 2, 1, 2, 3, 4]
    assert [row.distance for row in groups] == pytest.approx([0] * 6, abs=1e-12)


def test_each_document_type_is_encoded_as_separate_feature(spark, make_corpus):
    def make_papers(doctype, count, patent_count):
        attributes = {
            "doctype": doctype,
            "patent_count": patent_count,
            "is_retracted": False,
        }
        return [{"paperid": f"{doctype}-{i}", **attributes} for i in range(count)]

    common = [
        paper for i in range(20) for paper in make_papers(f"common{i}", 30, i % 2)
    ]
    rare = [
        *make_papers("cited", 20, 1),
        *make_papers("uncited", 20, 0),
        *make_papers("unseen", 1, 1),
    ]
    scored = predictions.patent_citation_model(spark, make_corpus(papers=common + rare))
    probabilities = dict(scored.select("paperid", "probability").collect())
    assert (
        probabilities["uncited-0"]
        < 0.3
        < probabilities["unseen-0"]
        < 0.7
        < probabilities["cited-0"]
    )
