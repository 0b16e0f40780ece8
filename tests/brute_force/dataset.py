"""In-memory reference dataset that applies changes sequentially, prunes orphans and rebuilds features from scratch."""

from collections import Counter
from dataclasses import dataclass

from mapslice.schema import layer_tags
from tests.brute_force.planar import Shape

POINT_TAGS = set(layer_tags("point"))
LINE_TAGS = set(layer_tags("line"))
AREA_KEYS = set(
    """aeroway amenity building harbour historic landuse leisure man_made military natural office place power
    public_transport shop sport tourism water waterway wetland""".split()
)


@dataclass
class Feature:
    tags: dict
    rings: list
    holes: tuple = ()

    @property
    def vertices(self) -> list:
        return [point for ring in (*self.rings, *self.holes) for point in ring]

    @property
    def rank(self) -> int:
        ranks = {"motorway": 9, "trunk": 8, "primary": 7, "secondary": 6, "tertiary": 4}
        return (
            ranks.get(self.tags["highway"].removesuffix("_link"), 3)
            if "highway" in self.tags
            else 0
        )

    @property
    def is_road(self) -> bool:
        return self.rank >= 6 or "railway" in self.tags


class Dataset:
    def __init__(self, rows=()):
        self.nodes, self.ways, self.relations = {}, {}, {}
        self.tables = {"node": self.nodes, "way": self.ways, "relation": self.relations}
        self.apply(rows)

    def apply(self, changes) -> None:
        for row in changes:
            table = self.tables[row["element_type"]]
            if row.get("op") == "delete":
                table.pop(row["id"], None)
            else:
                list_fields = {
                    name: row.get(name) or [] for name in ("nodes", "members")
                }
                table[row["id"]] = {
                    **row,
                    **list_fields,
                    "tags": dict(row.get("tags") or {}),
                }

    def prune(self) -> None:
        for way in list(self.ways.values()):
            if not any(node_id in self.nodes for node_id in way["nodes"]):
                del self.ways[way["id"]]
        for relation in list(self.relations.values()):
            if not any(
                member["ref"] in self.nodes or member["ref"] in self.ways
                for member in relation["members"]
            ):
                del self.relations[relation["id"]]

    def position(self, node_id: int):
        node = self.nodes.get(node_id)
        return (
            None
            if node is None or None in (node["lon"], node["lat"])
            else (node["lon"], node["lat"])
        )

    def found_nodes(self, way_id: int) -> list[int]:
        return (
            [
                node_id
                for node_id in self.ways[way_id]["nodes"]
                if self.position(node_id)
            ]
            if way_id in self.ways
            else []
        )

    def path(self, node_ids: list[int]) -> list:
        return list(map(self.position, node_ids))

    def close(self, way_ids: list[int]) -> list | None:
        chains = [self.found_nodes(way_id) for way_id in set(way_ids)]
        if not chains or any(len(chain) < 2 for chain in chains):
            return None
        if set(
            Counter(
                node_id for chain in chains for node_id in (chain[0], chain[-1])
            ).values()
        ) != {2}:
            return None
        rings = []
        while chains:
            ring = chains.pop()
            while ring[0] != ring[-1]:
                chains.remove(
                    chain := next(
                        chain for chain in chains if ring[-1] in (chain[0], chain[-1])
                    )
                )
                ring += (chain if chain[0] == ring[-1] else chain[::-1])[1:]
            rings.append(self.path(ring))
        return rings if min(map(len, rings)) >= 4 else None

    def features(self) -> dict[tuple[str, int], Feature]:
        features = {}
        for node_id, node in self.nodes.items():
            if POINT_TAGS & node["tags"].keys() and self.position(node_id):
                features["point", node_id] = Feature(
                    node["tags"], [[self.position(node_id)]]
                )
        for way_id, way in self.ways.items():
            tags, node_ids = way["tags"], self.found_nodes(way_id)
            if LINE_TAGS & tags.keys() and len(node_ids) >= 2:
                is_area = tags.get("area") == "yes" or (
                    AREA_KEYS & tags.keys() and tags.get("area") != "no"
                )
                is_closed = len(node_ids) >= 4 and node_ids[0] == node_ids[-1]
                layer = (
                    "polygon"
                    if is_area and is_closed and tags.get("natural") != "coastline"
                    else "line"
                )
                features[layer, way_id] = Feature(tags, [self.path(node_ids)])
        for relation_id, relation in self.relations.items():
            tags, way_ids = relation["tags"], [
                member["ref"]
                for member in relation["members"]
                if member["type"] == "way"
            ]
            relation_type = tags.get("type") if LINE_TAGS & tags.keys() else None
            lines = [
                self.path(node_ids)
                for node_ids in map(self.found_nodes, way_ids)
                if len(node_ids) >= 2
            ]
            if relation_type in ("multipolygon", "boundary") and (
                rings := self.close(way_ids)
            ):
                shapes = [Shape("polygon", [[ring]]) for ring in rings]
                depths = [
                    sum(all(map(shape.holds, ring)) for shape in shapes) - 1
                    for ring in rings
                ]
                shells, holes = (
                    [ring for ring, depth in zip(rings, depths) if depth % 2 == parity]
                    for parity in (0, 1)
                )
                features["polygon", -relation_id] = Feature(tags, shells, holes)
            elif relation_type in ("route", "boundary") and lines:
                features["line", -relation_id] = Feature(tags, lines)
        return features

    def counts(self) -> tuple[int, ...]:
        features = self.features()
        layer_counts = Counter(layer for layer, _ in features)
        n_roads = sum(
            feature.is_road
            for (layer, _), feature in features.items()
            if layer == "line"
        )
        return (
            *map(len, self.tables.values()),
            layer_counts["point"],
            layer_counts["line"],
            layer_counts["polygon"],
            n_roads,
        )
