"""Full rows of the command-log checks and stored-name conflicts, derived from the tables in plain Python."""

import pytest

from conftest import sf_dir
from helpers import duck
from storelytics.jobs import lifecycle


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_command_log(spark, sf):
    store = sf_dir(sf)
    logged = duck(store).execute("SELECT DISTINCT ON (seq) seq, action, order_id, actor, roles, wallet, wallet_error, "
                                 "amount FROM order_commands").fetchall()
    kept = lifecycle.command_log_dedup(spark, store).drop("ts").collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, logged))
    needed = {"pay": "customer", "pick_up": "courier", "deliver": "customer"}
    expected = {(seq, action, None if needed[action] in (roles or []) else "Missing Authorization Header")
                for seq, action, _, _, roles, *_ in logged}
    judged = [tuple(r) for r in lifecycle.command_authorization(spark, store).collect()]
    assert len(judged) == len(expected) and set(judged) == expected
