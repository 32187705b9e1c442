"""Tables that scale with the city are never broadcast, regardless of the size of their source files."""

import re

import pytest

from cityhum.plans.city import City
from cityhum.plans.estimates.queries import noise_from_traffic
from cityhum.plans.live.queries import stream_noise_traffic_match
from cityhum.plans.noise.queries import traffic_noise_correlation
from cityhum.plans.spatial import queries as spatial
from cityhum.streaming.noise import LiveNoiseTrafficMatch
from tests.support import get_physical_plan


@pytest.fixture
def broadcast_keys(spark, awkward_dir, monkeypatch):
    """Return a function that collects the first key of each broadcast join in a query, its checkpoints and writes."""
    dataframe_cls, plans = type(spark.range(0)), []

    def capture_plan(method):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )

    def get_keys(query) -> set[str]:
        plans.append(get_physical_plan(query(spark, awkward_dir)))
        return set(re.findall(r"BroadcastHashJoin \[(\w+)#", "".join(plans)))

    return get_keys


def test_building_traffic_load_avoids_broadcast_on_grid_and_road_id(broadcast_keys):
    assert not broadcast_keys(spatial.building_traffic_load) & {"grid", "road_id"}


def test_noise_model_avoids_broadcast_on_grid_and_road_id(broadcast_keys):
    assert not broadcast_keys(noise_from_traffic) & {"grid", "road_id"}


def test_live_match_passing_roads_avoid_broadcast_on_grid(broadcast_keys, tmp_path):
    def get_passing_roads(spark, data_dir):
        return LiveNoiseTrafficMatch(
            spark, str(tmp_path), City(spark, data_dir).passing_roads()
        ).near

    assert "grid" not in broadcast_keys(get_passing_roads)


def test_traffic_noise_correlation_avoids_broadcast_on_grid_and_road_id(broadcast_keys):
    assert not broadcast_keys(traffic_noise_correlation) & {"grid", "road_id"}


def test_nearest_road_avoids_broadcast_on_grid(broadcast_keys):
    assert "grid" not in broadcast_keys(spatial.nearest_road)


def test_noise_model_has_no_broadcast_hash_joins(broadcast_keys):
    assert not broadcast_keys(noise_from_traffic)


def test_traffic_noise_correlation_has_no_broadcast_hash_joins(broadcast_keys):
    assert not broadcast_keys(traffic_noise_correlation)


def test_live_match_batches_have_no_broadcast_hash_joins(broadcast_keys):
    assert not broadcast_keys(stream_noise_traffic_match)
