"""Listing queries against reference SQL, over the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from tessera.plans import class_tree, images, shards
from tests.oracle import assert_same

CASES = [
    (images.scan_image_tree, images.CURRENT_FILES_WITH_KIND_SQL),
    (images.image_catalog_as_of, images.CATALOG_AS_OF_SQL),
    (images.images_changed_since, images.UPLOADS_SINCE_WATERMARK_SQL),
    (images.image_version_history, images.VERSION_HISTORY_SQL),
    (images.upsert_image_catalog, images.CURRENT_CATALOG_SQL),
    (images.duplicate_images, images.DUPLICATE_CONTENTS_SQL),
    (images.approx_distinct_images, images.DISTINCT_CONTENTS_SQL),
    (images.approx_image_size_quantiles, images.SIZE_QUANTILES_SQL),
    (images.classify_files_by_job, images.FILES_BY_JOB_INPUT_SQL),
    (images.plan_hdr_conversion, images.HDR_DESTINATIONS_SQL),
    (images.duplicate_destinations, images.COLLIDING_DESTINATIONS_SQL),
    (images.match_backgrounds, images.BACKGROUND_MATCHES_SQL),
    (images.orphan_backgrounds, images.ORPHAN_BACKGROUNDS_SQL),
    (images.background_coverage_by_site, images.BACKGROUND_COVERAGE_SQL),
    (class_tree.scan_class_tree, class_tree.CLASS_TREE_ENTRIES_SQL),
    (class_tree.sample_per_class, class_tree.DRAW_COUNTS_SQL),
    (class_tree.interleave_classes_query, class_tree.INTERLEAVED_DRAWS_SQL),
    (shards.parse_manifests, shards.LISTED_SOURCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    root = os.path.join(data_root, folder)
    assert_same(query(spark, root), root, sql)
