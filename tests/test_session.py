"""Session helpers and configuration rules."""

from __future__ import annotations

from offerkit.config import OfferConfig
from offerkit.session import new_work_dir, shared_dir


def test_work_dirs_live_under_the_shared_folder_and_never_repeat(spark):
    root = shared_dir(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b
    assert a.startswith(root) and b.startswith(root)


def test_block_counts_are_settings():
    config = OfferConfig()
    assert (config.num_user_blocks, config.num_item_blocks) == (8, 8)
    assert OfferConfig(num_user_blocks=3).num_user_blocks == 3
