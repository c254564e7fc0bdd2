"""Fact tables declared in YAML, so adding one needs no new code. The bundled `.yml` specs are ready to use."""

from lanewise.specs.audit import audit_lanes
from lanewise.specs.build import build_fact, check_fact
from lanewise.specs.model import FactSpec, SpecError, bundled_yaml

__all__ = [
    "FactSpec",
    "SpecError",
    "audit_lanes",
    "build_fact",
    "bundled_yaml",
    "check_fact",
]
