"""Order messages made from another shop's database, and the writers of messages."""

import pytest

from ordertide.plans import publish, publish_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_imported_orders_equal_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(publish.import_order_history(spark, root), publish_sql.IMPORTED_ORDER_HISTORY_SQL, root)
