"""Job configuration: which catalog, version and layer a job reads.

A configuration is a JSON document (or the equivalent dict)::

    {"input_catalogs": {"map": {"path": "s3://bucket/catalog", "version": 4}},
     "output_catalog": {"path": "s3://bucket/out"},
     "alias": "map", "layer": "road-topology", "mode": "estimate", "fraction": 0.001, "seed": null}

Jobs resolve their input catalog, version and layer from it instead of
hard-coding them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass


@dataclass(frozen=True)
class JobConfig:
    catalog: str
    version: int
    layer: str = "road-topology"
    output: str | None = None
    fraction: float = 0.001
    seed: int | None = None
    mode: str = "exact"

    @classmethod
    def from_dict(cls, doc: dict, alias: str | None = None) -> "JobConfig":
        inputs = doc.get("input_catalogs") or {}
        if not inputs:
            raise ValueError("configuration names no input catalog")
        alias = alias or doc.get("alias")
        if alias is None:
            raise ValueError(f"configuration has no alias: choose one of the input catalogs {sorted(inputs)}")
        if alias not in inputs:
            raise ValueError(f"configuration has no input catalog {alias!r}")
        if doc.get("mode", cls.mode) not in ("exact", "estimate"):
            raise ValueError(f"mode must be exact or estimate, got {doc['mode']!r}")
        chosen = inputs[alias]
        version = chosen.get("version")
        if version is None or int(version) < 0:
            raise ValueError(f"input catalog {alias!r} needs a version >= 0")
        output = (doc.get("output_catalog") or {}).get("path")
        return cls(catalog=chosen["path"], version=int(version),
                   layer=doc.get("layer", cls.layer), output=output,
                   fraction=float(doc.get("fraction", cls.fraction)), seed=doc.get("seed"), mode=doc.get("mode", cls.mode))

    @classmethod
    def from_file(cls, path: str, alias: str | None = None) -> "JobConfig":
        with open(path, encoding="utf-8") as handle:
            return cls.from_dict(json.load(handle), alias)
