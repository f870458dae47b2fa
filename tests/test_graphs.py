"""Tests for hierarchies and clusters with long chains, large cycles and high-degree nodes."""

import random
from datetime import date

import pytest

from crewledger.operators.components import connected_components
from crewledger.plans.quality.duplicates import duplicate_people
from crewledger.plans.workforce import managers
from crewledger.settings import PLACEHOLDER_EMAIL
from crewledger.sql_definitions import sql_definition
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.rows import email, job, person, write_tables


@pytest.fixture(scope="module")
def tangled(tmp_path_factory):
    """Write a deep, cyclic and skewed manager hierarchy.

    It has a 70-node chain, cycles of length 1, 2, 16 and 37 with attached chains, and one
    manager with about a third of all nodes as direct reports.
    """
    rng = random.Random(0)
    ids = iter(rng.sample(range(10_000), 600))
    chain = [next(ids) for _ in range(70)]
    manager_by_node = dict(zip(chain, [None, *chain]))
    for length in (1, 2, 16, 37):
        cycle = [next(ids) for _ in range(length)]
        tail = [next(ids) for _ in range(20)]
        manager_by_node |= zip(cycle + tail, [cycle[-1], *cycle, *tail])
    for node in ids:
        manager_by_node[node] = rng.choice(
            [chain[3], rng.choice(list(manager_by_node))]
        )
    assignments = [
        job(
            rng.choice([1, 1, 1, node]),
            assignment_id=node,
            manager_assignment_id=manager,
            assignment_status_type=rng.choice(["ACTIVE", "INACTIVE", "SUSPENDED"]),
        )
        for node, manager in manager_by_node.items()
    ]
    return write_tables(tmp_path_factory.mktemp("tangled"), assignments=assignments)


@pytest.mark.parametrize(
    "name", ["reporting_chains", "manager_rollup", "acting_managers"]
)
def test_pointer_doubling_matches_stepwise_traversal(spark, tangled, name):
    assert_same_rows(
        getattr(managers, name)(spark, tangled), run_sql(tangled, sql_definition(name))
    )


def test_connected_components_match_union_find(spark):
    rng = random.Random(0)
    path = rng.sample(range(1000, 2000), 300)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(3000, 3300)),
        (7, 7),
    ]
    edges += [(rng.randrange(10, 500), rng.randrange(10, 500)) for _ in range(250)]

    parents = {}

    def find_root(node):
        return (
            node if parents.setdefault(node, node) == node else find_root(parents[node])
        )

    for src, dst in edges:
        if src != dst:
            low, high = sorted([find_root(src), find_root(dst)])
            parents[high] = low
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert values(components_df) == sorted((node, find_root(node)) for node in parents)


def test_duplicate_people_match_on_single_typo_or_home_email(spark, source):
    def make_person(person_id, surname, **fields):
        dob = date(1980, 1, 1)
        return person(
            person_id, first_name="Ann", last_name=surname, date_of_birth=dob, **fields
        )

    # The names and email addresses are synthetic test data.
    people = [
        make_person(1, "Smith"),
        make_person(2, " SMYTH "),
        make_person(3, "Smythe", emails=[email("Ann@example.org", "H1")]),
        person(4, emails=[email("ann@example.org ", "H1")]),
        make_person(
            5,
            "Msith",
            emails=[email("ann@example.org", "W1"), email(PLACEHOLDER_EMAIL, "H1")],
        ),
        make_person(6, "", emails=[email(PLACEHOLDER_EMAIL, "H1")]),
        make_person(7, "x" * 500 + "😀"),
        make_person(8, "x" * 501),
    ]
    clusters = [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (7, 7, 2), (8, 7, 2)]
    assert values(duplicate_people(spark, source(people=people))) == clusters
