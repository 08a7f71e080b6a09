"""Nearest stations against brute force over made-up places, the poles and the date line among them."""

import math
import random

from linesmith.plans.weather.neighbours import nearest_stations


def distance(a, b):
    (lat, lon), (lat2, lon2) = a, b
    up, across = (math.sin(math.radians((x - y) / 1000) / 2) for x, y in ((lat, lat2), (lon, lon2)))
    both = math.cos(math.radians(lat / 1000)) * math.cos(math.radians(lat2 / 1000))
    return 2 * 6371 * math.asin(min(1, math.sqrt(up * up + both * across * across)))


def nearest(places):
    for name, place in places.items():
        others = [(distance(place, other), n) for n, other in places.items() if n != name]
        yield name, *(min(others)[::-1] if others else (None, None))


def test_nearest_stations_equal_brute_force(spark):
    rng = random.Random(3)
    spots = [(90_000, 0), (90_000, 120_000), (89_990, 60_000), (-90_000, 5), (-60_000, 90_000), (10_000, 179_990), (10_000, -179_990), (10_000, 180_000)]
    spots += [(rng.randrange(50_000, 50_100), rng.randrange(8_000, 8_200)) for _ in range(80)]
    spots += [(rng.randrange(-90_000, 90_001), rng.randrange(-180_000, 180_001)) for _ in range(60)]
    spots += [(0, 0)] * 40 + [(20_000, 20_000), (20_000, 20_010), (20_000, 19_990)]
    places = {f"s{i:03}": spot for i, spot in enumerate(rng.sample(spots, len(spots)))}
    for chosen in (places, dict([*places.items()][:1]), {}):
        rows = [(name, *spot) for name, spot in chosen.items()]
        found = {r.station_id: r for r in nearest_stations(spark.createDataFrame(rows, "station_id string, lat int, lon int")).collect()}
        want = {name: rest for name, *rest in nearest(chosen)}
        assert found.keys() == want.keys()
        for name, (neighbour, km) in want.items():
            assert found[name].neighbour_id == neighbour or abs(distance(chosen[name], chosen[found[name].neighbour_id]) - km) < 1e-9
            assert found[name].distance_km == km or abs(found[name].distance_km - km) < 1e-9
