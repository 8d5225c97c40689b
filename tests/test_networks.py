"""Test graph queries against brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from changetide.analytics import collaboration, editors, navigation
from changetide.graphs import pagerank, paths, similarity
from changetide.operators.sequences import SLICE_ROWS_SETTING
from changetide.plans import networks, sql
from changetide.session import session_settings
from tests.builders import event, create_events_df, create_df
from tests.compare import assert_same_rows, connect_duckdb, rows

HUMAN_SAVES_SQL = (
    f"FROM wiki_changes WHERE {sql.IS_SAVE} AND {sql.IS_KNOWN_HUMAN} AND {sql.HAS_PAGE}"
)


def read_user_page_pairs(data_dir: str) -> set[tuple]:
    return set(
        connect_duckdb(data_dir)
        .sql(f'SELECT "user", (server_name, title) {HUMAN_SAVES_SQL}')
        .fetchall()
    )


def create_saves_df(spark, pairs):
    return create_events_df(
        spark, [event(user=user, title=page) for user, page in pairs]
    )


def make_user_chain(prefix: str, length: int) -> set[tuple]:
    """Build user-page pairs in which each user shares one page with the next."""
    return {
        (f"{prefix}{i}", f"{prefix}-page{i + offset}")
        for i in range(length)
        for offset in (0, 1)
    }


def pages_by_user(pairs) -> dict[str, set]:
    pages = defaultdict(set)
    for user, page in pairs:
        pages[user].add(page)
    return pages


def find_connected_components(pairs) -> list[tuple]:
    components = []
    for user, pages in pages_by_user(pairs).items():
        overlapping = [comp for comp in components if comp[1] & pages]
        components = [comp for comp in components if not comp[1] & pages]
        components.append(
            (
                {user}.union(*(comp[0] for comp in overlapping)),
                pages.union(*(comp[1] for comp in overlapping)),
            )
        )
    return [
        (user, min(users), len(users), len(pages))
        for users, pages in components
        for user in users
    ]


def find_k_core(pairs) -> list[tuple]:
    edges = set(pairs)
    while True:
        user_degrees, page_degrees = Counter(user for user, _ in edges), Counter(
            page for _, page in edges
        )
        retained_edges = {
            (user, page)
            for user, page in edges
            if user_degrees[user] > 1 and page_degrees[page] > 1
        }
        if retained_edges == edges:
            return [
                (user, degree, len(pages_by_user(pairs)[user]))
                for user, degree in user_degrees.items()
            ]
        edges = retained_edges


def assert_all_similar_editors_are_found(spark, pages: dict[str, set]) -> None:
    expected = [
        (
            a,
            b,
            len(pages[a] & pages[b]),
            len(pages[a] & pages[b]) / len(pages[a] | pages[b]),
        )
        for a, b in itertools.combinations(
            sorted(user for user in pages if len(pages[user]) >= 3), 2
        )
        if 2 * len(pages[a] & pages[b]) >= len(pages[a] | pages[b])
    ]
    saves_df = create_saves_df(
        spark, [(user, str(page)) for user in pages for page in pages[user]]
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: "16"}):
        assert_same_rows(collaboration.similar_editors(saves_df), expected)


def test_connected_components(spark, any_dir):
    assert_same_rows(
        networks.coediting_components(spark, any_dir),
        find_connected_components(read_user_page_pairs(any_dir)),
    )


def test_connected_components_with_long_chains_and_high_degree_page(spark):
    pairs = (
        make_user_chain("a", 200)
        | make_user_chain("b", 30)
        | {(f"fan{i}", "crowded") for i in range(200)}
        | {("", "alone")}
    )
    assert_same_rows(
        collaboration.coediting_components(create_saves_df(spark, pairs)),
        find_connected_components(pairs),
    )


def test_connected_components_of_sparse_random_graph(spark):
    rng = random.Random(10)
    pairs = {
        (f"user{rng.randrange(1000)}", f"page{rng.randrange(1000)}")
        for _ in range(1100)
    }
    assert_same_rows(
        collaboration.coediting_components(create_saves_df(spark, pairs)),
        find_connected_components(pairs),
    )


def test_k_core(spark, any_dir):
    assert_same_rows(
        networks.coediting_core(spark, any_dir),
        find_k_core(read_user_page_pairs(any_dir)),
    )


def test_k_core_keeps_cycles_and_bridges_and_prunes_dangling_chains(spark):
    cycles = (
        make_user_chain("ring", 40)
        | {("ring39", "ring-page0")}
        | make_user_chain("loop", 3)
        | {("loop2", "loop-page0")}
    )
    bridge = make_user_chain("bridge", 40) | {
        ("bridge0", "ring-page5"),
        ("bridge39", "loop-page1"),
    }
    dangling_chains = (
        make_user_chain("tail", 300)
        | {("tail0", "ring-page9")}
        | make_user_chain("loose", 101)
    )
    pairs = cycles | bridge | dangling_chains
    actual = rows(collaboration.coediting_core(create_saves_df(spark, pairs)))
    assert_same_rows(actual, find_k_core(pairs))
    assert len(actual) == 83


def test_similar_editors_are_all_found_for_small_and_large_sets(spark):
    rng = random.Random(4)
    pages = {
        f"user{i}": set(rng.sample(range(14), rng.randint(1, 7))) | {"hub"}
        for i in range(120)
    }
    for size in (6, 8, 9, 12, 15, 16, 17, 40, 90):
        base_pages = [f"{size}-{i}" for i in range(2 * size)]
        pages |= {
            f"twin{size}-{i}": set(base_pages[i : i + size])
            for i in range(size // 2 + 1)
        }
        pages[f"double{size}"] = set(base_pages)
    assert_all_similar_editors_are_found(spark, pages)


def test_similar_editors_are_found_when_they_share_only_their_most_popular_pages(spark):
    pages = {
        f"{num_shared}+{num_rare}": {
            *range(num_shared),
            *(f"{num_shared}+{num_rare}:{i}" for i in range(num_rare)),
        }
        for num_shared in range(4, 64, 3)
        for num_rare in (0, num_shared // 2, num_shared // 2 + 1, num_shared)
    }
    # Give the rare pages a second editor so they are not pruned from the graph.
    pages["everywhere"] = set().union(*pages.values())
    assert_all_similar_editors_are_found(spark, pages)


def test_server_overlap_with_editor_active_on_all_servers(spark):
    rng = random.Random(8)
    users = {
        f"server{i}": {"everywhere", *rng.sample("abcdefgh", rng.randrange(5))}
        for i in range(70)
    }
    expected = [
        (
            a,
            b,
            len(users[a]),
            len(users[b]),
            shared := len(users[a] & users[b]),
            shared / len(users[a] | users[b]),
        )
        for a, b in itertools.combinations(sorted(users), 2)
    ]
    events_df = create_events_df(
        spark,
        [
            event(user=user, server_name=server)
            for server in users
            for user in users[server]
        ],
    )
    assert_same_rows(editors.server_editor_overlap(events_df), expected)


def test_page_attention_rank(spark, any_dir, monkeypatch):
    monkeypatch.setattr(pagerank, "WEIGHT_PER_LANE", 3)
    query = f'SELECT DISTINCT "user", "timestamp", (server_name, title) {HUMAN_SAVES_SQL} AND {sql.HAS_VALID_TIMESTAMP}'
    transitions = [
        (source, target)
        for (user, ts, source), (next_user, next_ts, target) in itertools.pairwise(
            sorted(connect_duckdb(any_dir).sql(query).fetchall())
        )
        if user == next_user and source != target and next_ts - ts <= 1800
    ]
    out_degrees = Counter(source for source, _ in transitions)
    in_degrees = Counter(target for _, target in transitions)
    scores = dict.fromkeys(out_degrees | in_degrees, 1 / len(out_degrees | in_degrees))
    for _ in range(20):
        contribs = dict.fromkeys(
            scores,
            sum(scores[page] for page in scores if page not in out_degrees)
            / len(scores),
        )
        for source, target in transitions:
            contribs[target] += scores[source] / out_degrees[source]
        scores = {page: 0.15 / len(scores) + 0.85 * contribs[page] for page in scores}
    with session_settings(spark, {SLICE_ROWS_SETTING: "16"}):
        actual_df = networks.page_attention_rank(spark, any_dir)
    assert_same_rows(
        actual_df, [(*page, in_degrees[page], score) for page, score in scores.items()]
    )


@pytest.mark.parametrize("candidates_per_path", [0, 1, 1000])
def test_shortest_paths_are_independent_of_candidate_limit(
    spark, monkeypatch, candidates_per_path
):
    rng = random.Random(9)
    edges = {tuple(rng.sample(range(40), 2)) for _ in range(100)} | {
        (i, i + 1) for i in range(39, 50)
    }
    distances, frontier = {}, edges
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=0) + 1)
        frontier = {
            (src, dst)
            for src, via in frontier
            for edge_src, dst in edges
            if edge_src == via
        } - distances.keys()
    monkeypatch.setattr(paths, "CANDIDATES_PER_PATH", candidates_per_path)
    actual_df = paths.shortest_paths(create_df(spark, edges, "source int, target int"))
    assert_same_rows(
        actual_df, [(*endpoints, distance) for endpoints, distance in distances.items()]
    )


def test_category_reach_with_long_cycle(spark):
    edges = [(f"C{i}", f"C{(i + 1) % 21}") for i in range(21)] + [
        ("C0", "leaf"),
        ("C20", "leaf"),
        ("top", "C1"),
    ]
    events = [
        event(type="categorize", title=category, comment=f"[[{member}]] put in")
        for category, member in edges
    ]
    actual = {
        category: rest
        for _, category, *rest in rows(
            navigation.category_reach(create_events_df(spark, events))
        )
    }
    assert actual["C0"] == [2, 21, 20, True]
    assert actual["C1"] == [1, 21, 20, True]
    assert actual["top"] == [1, 22, 21, False]


def test_communities_recover_planted_groups_despite_hubs(spark):
    rng = random.Random(5)
    users = [f"{group}-{i}" for group in "abcde" for i in range(25)]
    pairs = {
        (user, f"{user[0]}-page{rng.randrange(30)}") for user in users for _ in range(8)
    }
    pairs |= (
        {("hub", page) for _, page in pairs}
        | {(user, "front page") for user in users}
        | {("loner", "diary")}
    )
    actual = {
        user: rest
        for user, *rest in rows(
            collaboration.editing_communities(create_saves_df(spark, pairs))
        )
    }
    assert actual["loner"] == ["loner", 1, 1]
    top_labels = [
        Counter(actual[user][0] for user in users if user[0] == group).most_common(1)[0]
        for group in "abcde"
    ]
    assert len({label for label, _ in top_labels}) == 5
    assert min(count for _, count in top_labels) >= 23


def test_communities_split_largest_component_without_crossing_components(
    spark, data_dir
):
    pairs = read_user_page_pairs(data_dir)
    component_by_user = {
        user: (label, size) for user, label, size, _ in find_connected_components(pairs)
    }
    actual = rows(networks.editing_communities(spark, data_dir))
    assert sorted(user for user, *_ in actual) == sorted(component_by_user)
    assert all(
        component_by_user[user] == component_by_user[community]
        for user, community, *_ in actual
    )
    assert (
        1
        < max(size for _, _, size, _ in actual)
        < max(size for _, size in component_by_user.values()) / 2
    )


def test_communities_have_high_modularity_and_correct_sizes(spark, larger_dir):
    pairs = read_user_page_pairs(larger_dir)
    actual = rows(networks.editing_communities(spark, larger_dir))
    community_by_user = {user: community for user, community, *_ in actual}
    user_counts = Counter(community_by_user.values())
    pages = pages_by_user((community_by_user[user], page) for user, page in pairs)
    assert all(
        sizes == [user_counts[community], len(pages[community])]
        for _, community, *sizes in actual
    )

    community_counts_by_page = defaultdict(Counter)
    for user, page in pairs:
        community_counts_by_page[page][community_by_user[user]] += 1
    shared_page_counts = [
        counts for counts in community_counts_by_page.values() if counts.total() > 1
    ]
    volumes = Counter(
        community for counts in shared_page_counts for community in counts.elements()
    )
    num_edges = volumes.total()
    excess_edges = sum(
        max(
            count - counts.total() * volumes[community] / num_edges
            for community, count in counts.items()
        )
        for counts in shared_page_counts
    )
    assert excess_edges / num_edges > 0.75


def test_communities_are_independent_of_partitioning(spark):
    rng = random.Random(9)
    saves_df = create_saves_df(
        spark,
        {
            (f"user{user}", f"page{rng.randrange(40)}")
            for user in range(60)
            for _ in range(2)
        },
    )
    results = []
    for num_partitions in ("2", "3"):
        settings = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.enabled": "false",
        }
        with session_settings(spark, settings):
            results.append(sorted(rows(collaboration.editing_communities(saves_df))))
    assert results[0] == results[1]


def test_similarity_join_splits_hot_key_without_missing_or_duplicate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "MEMBERS_PER_BLOCK", 4)
    users = [f"user{i:02d}" for i in range(15)]
    actual_df = collaboration.similar_editors(
        create_saves_df(spark, {(user, page) for user in users for page in "abc"})
    )
    assert sorted(rows(actual_df)) == [
        (*pair, 3, 1.0) for pair in itertools.combinations(users, 2)
    ]
