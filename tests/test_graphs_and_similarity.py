"""Test graph and similarity operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from remitflow.operators import similar_sets
from remitflow.operators.bipartite import k_core, page_rank
from remitflow.operators.components import connected_components
from remitflow.operators.edit_distance import find_similar_name_pairs
from remitflow.operators.overlap import overlapping_pairs
from remitflow.operators.set_signatures import bands_needed
from remitflow.operators.similar_sets import find_similar_sets
from remitflow.plans import network
from tests.brute_force import edit_distance
from tests.compare import assert_same_rows, collect_rows
from tests.samples import read_table


def read_valid_payments(data_dir):
    return [
        row
        for row in read_table(data_dir, "payments")
        if row["physician_id"] and row["payer"]
    ]


def create_membership_df(spark, sets):
    return spark.createDataFrame(
        [(owner, item) for owner in sets for item in sets[owner]],
        "owner string, item string",
    )


def brute_force_page_rank(weights, iterations):
    neighbours = defaultdict(dict)
    for (physician, payer), weight in weights.items():
        neighbours["physician", physician]["payer", payer] = neighbours["payer", payer][
            "physician", physician
        ] = weight
    weighted_degree = {node: sum(edges.values()) for node, edges in neighbours.items()}
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(scores)
            + 0.85
            * sum(scores[src] * w / weighted_degree[src] for src, w in edges.items())
            for node, edges in neighbours.items()
        }
    return [(*node, score) for node, score in scores.items()]


def brute_force_k_core(edges, k):
    while True:
        left_degrees, right_degrees = Counter(left for left, _ in edges), Counter(
            right for _, right in edges
        )
        remaining_edges = {
            (left, right)
            for left, right in edges
            if left_degrees[left] >= k and right_degrees[right] >= k
        }
        if remaining_edges == edges:
            return edges
        edges = remaining_edges


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_network_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    weights = Counter()
    for row in read_valid_payments(data_dir):
        if 0 < (row["amount"] or 0) < float("inf"):
            weights[row["physician_id"], row["payer"]] += row["amount"]
    assert_same_rows(
        network.payment_network_rank(spark, data_dir),
        brute_force_page_rank(weights, 20),
    )


@pytest.mark.parametrize("iterations", [1, 5])
def test_page_rank_with_broadcast_disabled(spark, settings, iterations):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(5)
    weights = {
        (str(rng.randrange(30)), str(rng.randrange(10))): rng.uniform(1, 9)
        for _ in range(80)
    }
    edges = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        ["left", "right", "weight"],
    )
    scores_by_type = zip(
        ("physician", "payer"), page_rank(edges, iterations, max_broadcast_bytes=0)
    )
    scores = [
        (node_type, *row)
        for node_type, df in scores_by_type
        for row in collect_rows(df)
    ]
    assert_same_rows(scores, brute_force_page_rank(weights, iterations))


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_large_payment_core(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    large_payments = [
        row
        for row in read_valid_payments(data_dir)
        if row["amount"] is not None and not row["amount"] <= 1000
    ]
    core = brute_force_k_core(
        {(row["physician_id"], row["payer"]) for row in large_payments}, 2
    )
    degrees = Counter(
        node for edge in core for node in zip(("physician", "payer"), edge)
    )
    assert degrees
    assert_same_rows(
        network.large_payment_core(spark, data_dir),
        [(*node, n) for node, n in degrees.items()],
    )


@pytest.mark.parametrize("k", [2, 3])
def test_k_core_prunes_dangling_path_from_cycle(spark, k):
    cycle = {(n, (n + step) % 4) for n in range(4) for step in (0, 1)}
    dangling_path = {(n + step, n) for n in range(3, 12) for step in (0, 1)}
    core = k_core(
        spark.createDataFrame(sorted(cycle | dangling_path), ["left", "right"]), k
    )
    assert_same_rows(core, cycle if k == 2 else [])


def test_k_core_prunes_long_path_in_bulk_and_keeps_bridge_between_cycles(spark):
    """Pruning these 1,000 edges one at a time would take 1,000 Spark jobs."""
    cycles = {
        (start + n, start + (n + step) % 4)
        for start in (0, 100)
        for n in range(4)
        for step in (0, 1)
    }
    bridge = {(n + step, n) for n in range(3, 100) for step in (0, 1)}
    dangling_path = {(n + step, n) for n in range(103, 603) for step in (0, 1)}
    assert_same_rows(
        k_core(
            spark.createDataFrame(
                sorted(cycles | bridge | dangling_path), ["left", "right"]
            ),
            2,
        ),
        cycles | bridge,
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = [f"{n:04}" for n in range(900)]
    random.Random(6).shuffle(nodes)
    chain = nodes[:600]
    cycle = nodes[600:700]
    star = nodes[700:]
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise([*cycle, cycle[0]]),
        *((max(star), leaf) for leaf in star),
    ]
    edges += [("alone", "alone"), ("alone", None), edges[0]]
    roots = connected_components(spark.createDataFrame(edges, ["a", "b"]), "a", "b")
    assert_same_rows(
        roots,
        [
            (node, min(component))
            for component in (chain, cycle, star)
            for node in component
            if node != min(component)
        ],
    )


@pytest.mark.parametrize(
    ("at_least", "tile_width"), [(1, 4), (3, 4), (5, 1), (3, 1000)]
)
def test_overlaps_are_exact_with_skewed_items(spark, at_least, tile_width):
    rng = random.Random(7)
    sets = {
        f"o{n}": {f"i{item}" for item in range(30) if rng.random() < 2 / (item + 1.5)}
        for n in range(40)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= at_least
    ]
    assert expected
    assert_same_rows(
        overlapping_pairs(create_membership_df(spark, sets), at_least, tile_width),
        expected,
    )


def test_items_shared_by_all_owners_do_not_cause_pair_explosion(spark):
    """Enumerating all pairs of these 200,000 owners would take hours."""
    owner = F.col("id")
    items = F.array(F.lit(-1), F.lit(-2), F.when(owner < 2, 0).otherwise(owner))
    memberships = spark.range(200_000).select(
        owner.alias("owner"), F.explode(items).alias("item")
    )
    assert collect_rows(overlapping_pairs(memberships, at_least=3)) == [(0, 1, 3, 3, 3)]


@pytest.mark.parametrize(
    ("max_distance", "long_name"), [(2, 48), (2, 6), (2, 1), (1, 5), (3, 7)]
)
def test_finds_similar_pairs_of_short_and_long_names(spark, max_distance, long_name):
    rng = random.Random(8)
    names = sorted(
        {"".join(rng.choices("aé𝒜", k=rng.randint(1, 10))) for _ in range(300)}
    )
    distances = (
        (a, b, edit_distance(a, b)) for a, b in itertools.combinations(names, 2)
    )
    pairs = find_similar_name_pairs(
        spark.createDataFrame([[name] for name in names], ["name"]),
        max_distance,
        long_name,
    )
    assert_same_rows(pairs, [pair for pair in distances if pair[2] <= max_distance])


def test_very_long_names_are_compared_without_truncation(spark):
    name = "".join(random.Random(9).choices("abc", k=20_000))
    names = spark.createDataFrame([[name], [f"x{name}y"], [f"{name}zzz"]], ["name"])
    assert collect_rows(find_similar_name_pairs(names, 2)) == [(name, f"x{name}y", 2)]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_payer_name_near_matches(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    payers = ((row["payer"] or "").lower() for row in read_table(data_dir, "payments"))
    counts = Counter(
        "".join(char for char in payer if char.isalpha() or char.isdecimal())
        for payer in payers
    )
    char_counts = {name: Counter(name) for name in counts if name}
    expected = [
        (a, b, distance, counts[a], counts[b])
        for a, b in itertools.combinations(sorted(char_counts), 2)
        if abs(len(a) - len(b)) <= 2 and (char_counts[a] - char_counts[b]).total() <= 2
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert expected
    assert_same_rows(network.payer_name_near_matches(spark, data_dir), expected)


def jaccard(left, right):
    return len(left & right) / len(left | right)


def assert_valid_similar_pairs(matches, sets):
    assert len(matches) == len({owner for owner, _, _ in matches})
    for owner, peer, similarity in matches:
        assert owner != peer and similarity == jaccard(sets[owner], sets[peer]) >= 0.5


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_peer_search_has_high_recall_and_no_false_positives(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    payers_by_physician = defaultdict(set)
    for row in read_valid_payments(data_dir):
        payers_by_physician[row["physician_id"]].add(row["payer"])
    sets = {
        physician: payers
        for physician, payers in payers_by_physician.items()
        if len(payers) >= 3
    }
    pairs = (
        pair
        for pair in itertools.combinations(sets, 2)
        if jaccard(*map(sets.get, pair)) >= 0.5
    )
    physicians_with_peers = set(itertools.chain.from_iterable(pairs))
    matches = collect_rows(network.similar_physician_peers(spark, data_dir))
    assert_valid_similar_pairs(matches, sets)
    assert len(matches) >= 0.9 * len(physicians_with_peers) > 0


@pytest.mark.parametrize(("threshold", "items"), [(0.5, 25), (0.5, 400), (0.7, 25)])
def test_similarity_search_has_full_recall_for_small_sets(spark, threshold, items):
    rng = random.Random(13)
    weights = [1 / (item + 1) for item in range(items)]
    samples = (
        set(map(str, rng.choices(range(items), weights, k=rng.randint(3, 16))))
        for _ in range(600)
    )
    sets = {str(n): sample for n, sample in enumerate(samples) if len(sample) >= 3}
    similar_pairs = {
        pair
        for pair in itertools.permutations(sets, 2)
        if jaccard(*map(sets.get, pair)) >= threshold
    }
    matches = collect_rows(
        find_similar_sets(
            create_membership_df(spark, sets), threshold, min_size=3
        ).drop("similarity")
    )
    assert set(matches) <= similar_pairs
    assert (
        sorted(owner for owner, _ in matches)
        == sorted({owner for owner, _ in similar_pairs})
        != []
    )


def test_similarity_search_handles_many_near_duplicates_and_large_sets(spark):
    sets = {f"equal{n}": set("abc") for n in range(5000)}
    sets |= {f"alike{n}": {*"uvwxyz", str(n)} for n in range(5000)}
    sets |= {
        "huge": set(map(str, range(30_000))),
        "huge too": set(map(str, range(2000, 32_000))),
        "alone": set("kl"),
    }
    matches = collect_rows(find_similar_sets(create_membership_df(spark, sets), 0.5))
    assert_valid_similar_pairs(matches, sets)
    assert {owner for owner, _, _ in matches} == sets.keys() - {"alone"}


@pytest.mark.parametrize("hashes", [1, 3, 4, 7])
def test_band_count_meets_target_recall_at_any_width(hashes):
    assert 1 - (1 - 0.5**hashes) ** bands_needed(hashes, 0.5, 0.96) >= 0.96


def test_candidate_count_scales_roughly_linearly_with_physicians(
    spark, small_dir, large_dir, monkeypatch
):
    captured_candidates = []
    original_filter = similar_sets._likely

    def capture_candidates(candidates, threshold):
        captured_candidates.append(candidates)
        return original_filter(candidates, threshold)

    def count_candidates(data_dir):
        network.similar_physician_peers(spark, data_dir)
        return captured_candidates[-1].count()

    monkeypatch.setattr(similar_sets, "_likely", capture_candidates)
    assert count_candidates(large_dir) <= 15 * count_candidates(small_dir)
