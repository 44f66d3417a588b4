"""Tests comparing approximations with exact results, and trained models with simple baselines on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from schemewatch import datasets
from schemewatch.analytics import queries
from schemewatch.analytics.complaint_types import suggest_types
from schemewatch.analytics.forecast import forecast_late_remittances
from schemewatch.analytics.identities import build_identity_clusters
from schemewatch.analytics.sql import EMPLOYER_REMITTANCES, IDENTITY_CLUSTERS
from schemewatch.functions.sql import (
    SCHEMES,
    normalized_key,
    month,
    quarter,
    latest_batch_rows,
)
from schemewatch.mart.queries import net_risk_rating
from schemewatch.mart.ratings import net_risk_ratings
from schemewatch.operators.frames import constant_frame
from schemewatch.scoring.prudential import ALLOCATION_CAPS
from schemewatch.scoring.sql import ALLOCATION_LIMITS
from schemewatch.sources.extract import Extract
from tests.support import (
    assert_same_rows,
    collect_rows,
    count_rows_shuffled,
    run_sql,
    write_extract,
)

COMPLAINTS_SCHEMA = "row_id int, time_added_to_db timestamp_ntz, type_of_complaint string, description_of_complaint string"


def test_distinct_contributor_estimates_are_within_five_percent(spark, any_extract):
    exact = run_sql(
        any_extract,
        f"""SELECT tier, referenceperiodyear, period, count(*) AS lines, count(DISTINCT card_no) AS people FROM (
                SELECT *, unnest([referenceperiod, {quarter()}, 'Annual']) AS period FROM (
                    SELECT *, unnest(['ALL', coalesce(tier_type::VARCHAR, 'UNKNOWN')]) AS tier
                    FROM contributions JOIN {SCHEMES} USING (entity_id)
                    WHERE card_no IS NOT NULL AND referenceperiodyear IS NOT NULL AND {month()} IS NOT NULL))
            GROUP BY ALL""",
    )
    estimates = collect_rows(queries.distinct_contributors(spark, any_extract))
    for (*key, estimate), (*exact_key, exact_count) in zip(
        estimates, collect_rows(exact), strict=True
    ):
        assert key == exact_key and abs(estimate - exact_count) <= max(
            3, 0.05 * exact_count
        )


def test_quantiles_are_input_values_within_rank_tolerance(spark, any_extract):
    exact = run_sql(
        any_extract,
        f"""SELECT referenceperiodyear, referenceperiod, list_sort(list(contribution_amount)) FROM {latest_batch_rows("0404")}
            WHERE contribution_amount IS NOT NULL GROUP BY ALL""",
    )
    estimates = collect_rows(queries.contribution_quantiles(spark, any_extract))
    for (year, label, row_count, *quantiles), (*period, amounts) in zip(
        estimates, collect_rows(exact), strict=True
    ):
        assert [year, label, row_count] == [
            *period,
            len(amounts),
        ] and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * row_count
                <= max_rank + tolerance
            )


def test_quantiles_handle_max_decimal_amount(spark, tmp_path):
    max_amount = Decimal("999999999999999999.999999")
    row = {
        "entity_id": "S",
        "referenceperiodyear": 2024,
        "referenceperiod": "May",
        "contribution_amount": max_amount,
    }
    extract = write_extract(
        tmp_path,
        {"0404": [row | {"row_id": 1, "time_added_to_db": datetime(2024, 6, 1)}]},
    )
    assert collect_rows(queries.contribution_quantiles(spark, extract)) == [
        (2024, "May", 1, max_amount, max_amount, max_amount)
    ]


def test_identity_clusters_match_recursive_sql(spark, sample_extract):
    contributions_df = Extract(spark, sample_extract).returns(datasets.CONTRIBUTIONS)
    assert_same_rows(
        build_identity_clusters(contributions_df),
        run_sql(sample_extract, IDENTITY_CLUSTERS),
    )


def test_forecast_is_as_accurate_as_smoothed_late_rate_baseline(spark, sample_extract):
    months_sql = f"""(SELECT *, referenceperiodyear * 12 + {month()} AS m, m = max(m) OVER () AS target, score = 4 AS late
                  FROM ({EMPLOYER_REMITTANCES}) WHERE m IS NOT NULL)"""
    history_sql = f"""SELECT entity_id, employer_key, count(*) FILTER (NOT target) AS history_months,
                         count(*) FILTER (late AND NOT target) AS late_months, bool_or(late AND target) AS was_late
                  FROM {months_sql} GROUP BY ALL HAVING bool_or(target)"""
    forecast_df = queries.late_remittance_forecast(spark, sample_extract)
    assert_same_rows(
        forecast_df.drop("late_probability"), run_sql(sample_extract, history_sql)
    )
    [(base_rate,)] = collect_rows(
        run_sql(
            sample_extract, f"SELECT avg(late::INT) FROM {months_sql} WHERE NOT target"
        )
    )
    forecast_pdf = forecast_df.toPandas()

    def brier_score(probability) -> float:
        return ((probability - forecast_pdf.was_late) ** 2).mean()

    assert (
        len(forecast_pdf) >= 150 and forecast_pdf.late_probability.between(0, 1).all()
    )
    assert (
        brier_score(forecast_pdf.late_probability)
        <= brier_score(
            (forecast_pdf.late_months + base_rate) / (forecast_pdf.history_months + 1)
        )
        + 0.005
    )
    assert brier_score(forecast_pdf.late_probability) < brier_score(base_rate)


def test_forecast_has_no_target_leakage(spark, sample_extract):
    remittances_df = queries.employer_late_remittances(spark, sample_extract)
    is_june = F.col("referenceperiod") == "June"
    late_june_df = remittances_df.withColumn(
        "late_receipts", F.when(is_june, 1).otherwise(F.col("late_receipts"))
    )
    assert_same_rows(
        *(
            forecast_late_remittances(df).drop("was_late")
            for df in (late_june_df, remittances_df)
        )
    )
    assert set(
        collect_rows(
            forecast_late_remittances(remittances_df.where(is_june)), "late_probability"
        )
    ) == {(0.5,)}


def test_peer_group_inertia_does_not_exceed_government_share_quartile_baseline(
    spark, any_extract
):
    shares_sql = ", ".join(
        f"{asset_class} / total_aum" for asset_class in ALLOCATION_CAPS
    )
    allocations_sql = f"""SELECT entity_id, arg_min([{shares_sql}], row_id) FROM ({ALLOCATION_LIMITS})
                      JOIN {latest_batch_rows("0301")} USING (entity_id, referenceperiodyear, referenceperiod) GROUP BY ALL"""
    expected_schemes, points = zip(
        *collect_rows(run_sql(any_extract, allocations_sql)), strict=True
    )
    actual_schemes, government_shares, groups, distances = zip(
        *collect_rows(queries.allocation_peer_groups(spark, any_extract)), strict=True
    )
    points, groups = np.array(points), np.array(groups)
    assert actual_schemes == expected_schemes and set(groups) <= {0, 1, 2, 3}
    np.testing.assert_allclose(government_shares, points[:, 0])

    centroids = {group: points[groups == group].mean(axis=0) for group in set(groups)}
    assigned_distances = np.linalg.norm(
        points - [centroids[group] for group in groups], axis=1
    )
    nearest_distances = np.min(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids.values()],
        axis=0,
    )
    np.testing.assert_allclose(distances, assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances <= nearest_distances) >= 0.99
    quartiles = np.array_split(points[np.argsort(points[:, 0], kind="stable")], 4)
    assert (assigned_distances**2).sum() <= sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
    )


def test_suggested_types_beat_majority_class_baseline_on_holdout(spark, sample_extract):
    holdout_sql = f"""SELECT row_id, {normalized_key("type_of_complaint")} AS filed_type FROM complaints
                    WHERE description_of_complaint IS NOT NULL AND time_added_to_db >= '2024-07-01'"""
    suggestions_df = queries.complaint_type_suggestions(spark, sample_extract)
    assert_same_rows(
        suggestions_df.drop("suggested_type"), run_sql(sample_extract, holdout_sql)
    )
    labelled_rows = collect_rows(
        suggestions_df.dropna(subset=["filed_type"]), "filed_type", "suggested_type"
    )
    [(_, majority_count)] = Counter(label for label, _ in labelled_rows).most_common(1)
    assert sum(
        label == prediction for label, prediction in labelled_rows
    ) >= majority_count + 0.2 * len(labelled_rows)


@pytest.mark.parametrize(
    ("earlier", "expected"),
    [
        ([], [None] * 4),
        ([(None, "late")], [None] * 4),
        ([("De-lay", "late")], ["delay"] * 4),
        (
            [(" - ", "late"), ("", "..."), ("Wrong", "écart")],
            ["wrong", "wrong", "", ""],
        ),
        (
            [("Delay", "late"), ("delay", "very late"), ("Wrong", "ÉCART")],
            ["wrong", "wrong", "delay", "delay"],
        ),
    ],
)
def test_suggestions_with_minimal_training_data(spark, earlier, expected):
    train_time = datetime(2024, 6, 30)
    cutoff = datetime(2024, 7, 1)
    rows = [(-1, train_time, label, text) for label, text in earlier]
    rows += [
        (row_id, cutoff, None, text)
        for row_id, text in enumerate(["un écart", "UN ÉCART", "late!", "", None])
    ]
    assert [
        row[-1]
        for row in collect_rows(
            suggest_types(constant_frame(spark, rows, COMPLAINTS_SCHEMA), cutoff)
        )
    ] == expected


def test_rarest_of_many_types_can_be_suggested(spark):
    train_time = datetime(2024, 6, 30)
    cutoff = datetime(2024, 7, 1)
    rows = [(-1, train_time, f"type{i}", f"about matter{i}") for i in range(300)] * 2
    rows += [
        (-1, train_time, "Rare", "about zebras"),
        (1, cutoff, None, "About the zebras"),
        (2, cutoff, None, "matter299"),
    ]
    suggestions = collect_rows(
        suggest_types(constant_frame(spark, rows, COMPLAINTS_SCHEMA), cutoff)
    )
    assert suggestions == [(1, None, "rare"), (2, None, "type299")]


def test_suggestions_match_reference_naive_bayes(spark):
    rng = np.random.default_rng(5)
    train_time = datetime(2024, 6, 30)
    cutoff = datetime(2024, 7, 1)
    documents = [
        [f"w{word}" for word in rng.integers(25, size=rng.integers(1, 5))]
        for _ in range(500)
    ]
    train_examples = [(f"type{rng.integers(6)}", set(doc)) for doc in documents[:300]]
    vocabulary = set().union(*(words for _, words in train_examples))

    def compute_log_scores(words):
        for label in {label for label, _ in train_examples}:
            class_docs = [
                doc for doc_label, doc in train_examples if doc_label == label
            ]
            word_counts = Counter(word for doc in class_docs for word in doc)
            word_probs = [
                (word_counts[word] + 0.01)
                / (word_counts.total() + 0.01 * len(vocabulary))
                for word in words
            ]
            if words & set(word_counts):
                yield label, np.log(len(class_docs)) + np.log(word_probs).sum()

    rows = [(-1, train_time, label, " ".join(words)) for label, words in train_examples]
    rows += [
        (row_id, cutoff, None, " ".join(documents[row_id]))
        for row_id in range(300, 500)
    ]
    suggestions = collect_rows(
        suggest_types(constant_frame(spark, rows, COMPLAINTS_SCHEMA), cutoff),
        "row_id",
        "suggested_type",
    )
    assert [row_id for row_id, _ in suggestions] == list(range(300, 500))
    for row_id, label in suggestions:
        reference_scores = dict(compute_log_scores(set(documents[row_id])))
        assert reference_scores[label] == pytest.approx(max(reference_scores.values()))


def test_duplicate_descriptions_are_scored_only_once(spark, no_broadcasts):
    train_time = datetime(2024, 6, 30)
    cutoff = datetime(2024, 7, 1)
    num_types = 100
    num_duplicates = 2000
    rows = [(-1, train_time, f"type{i}", f"about matter{i}") for i in range(num_types)]
    rows += [
        (row_id, cutoff, None, ("About matter7", "matter7, about")[row_id % 2])
        for row_id in range(num_duplicates)
    ]
    complaints_df = constant_frame(spark, rows, COMPLAINTS_SCHEMA)
    suggestions = []
    rows_shuffled = count_rows_shuffled(
        spark,
        lambda: suggestions.extend(
            collect_rows(suggest_types(complaints_df, cutoff), "suggested_type")
        ),
    )
    assert (
        suggestions == [("type7",)] * num_duplicates
        and rows_shuffled < num_types * num_duplicates / 10
    )


def test_rating_is_based_on_mitigated_likelihood_times_impact(spark, tmp_path):
    history_rows = [
        (1, "scheme_kri", "large", "KRI_ID_0001", 1, None),
        (2, "scheme_kri", "large", "KRI_ID_0001", 4, None),
        (2, "scheme_kri", "small", "KRI_ID_0001", 4, 2),
        (1, "trustee_kri", "T", "KRI_ID_0024", 1, None),
        (1, "statistic", "large", "STAT_ID_0025", 97, None),
        (2, "statistic", "small", "STAT_ID_0025", 3, None),
    ]
    columns = (
        "calculation_id",
        "result_kind",
        "entity_id",
        "indicator_id",
        "raw_value",
        "onsite_mitigation",
    )
    entities = [
        ("scheme", "large"),
        ("scheme", "silent"),
        ("scheme", "small"),
        ("trustee", "T"),
    ]
    extract = write_extract(
        tmp_path,
        calculation_history=[
            dict(zip(columns, row, strict=True), result_id=n)
            for n, row in enumerate(history_rows)
        ],
        register_entities=[
            {"entity_key": key, "entity_kind": kind, "entity_code": code}
            for key, (kind, code) in enumerate(entities)
        ],
        appointments=[{"scheme_key": 2, "provider_key": 3, "is_active": True}],
    )
    gross, net = ((score * 0.12 + 1 * 0.15) / 0.27 for score in (4, 4 - 3 * 0.2))
    assert collect_rows(net_risk_rating(spark, extract).drop("scheme_type_code")) == [
        ("large", None, 1, 4, 4, 4, 16, 4),
        ("silent", None, 0, None, None, 1, None, None),
        pytest.approx(("small", "T", 2, gross, net, 2, 2 * net, 2)),
    ]


def test_high_score_or_type_weight_increases_small_scheme_rating(spark, tmp_path):
    schemes = {"clean": (1, 0), "risky": (4, 0), "weighty": (1, 1)}
    entities = [
        {"entity_key": key, "entity_kind": "scheme_type", "entity_code": code}
        for key, code in enumerate("AB")
    ]
    history_rows = []
    for key, (code, (score, type_key)) in enumerate(schemes.items(), 2):
        entities.append(
            {
                "entity_key": key,
                "entity_kind": "scheme",
                "entity_code": code,
                "scheme_type_key": type_key,
            }
        )
        history_rows.append(
            dict(
                result_kind="scheme_kri",
                entity_id=code,
                indicator_id="KRI_ID_0001",
                raw_value=score,
            )
        )
    extract = Extract(
        spark,
        write_extract(
            tmp_path, calculation_history=history_rows, register_entities=entities
        ),
    )
    ratings_df = net_risk_ratings(
        extract.history, extract.register, type_weights={"B": 0.25}
    )
    assert collect_rows(ratings_df, "scheme_id", "impact_value", "rating") == [
        ("clean", 1, 1),
        ("risky", 1, 4),
        ("weighty", 1, 2),
    ]


def test_every_registered_scheme_has_one_rating_in_valid_range(spark, any_extract):
    ratings_df = net_risk_rating(spark, any_extract)
    assert collect_rows(ratings_df, "scheme_id") == collect_rows(
        run_sql(any_extract, f"SELECT entity_id FROM {SCHEMES}")
    )
    for *_, gross, net, _, risk, rating in collect_rows(
        ratings_df.where("indicators > 0")
    ):
        assert (
            1 <= net <= gross <= 4
            and 1 <= risk <= 16
            and rating == min(max(risk // 4 + 1, int(net + 0.5)), 4)
        )
