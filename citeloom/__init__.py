"""Scholarly publication analytics on Spark: cohorts, dashboards, citation and author networks."""

from citeloom.operators.graph import Graph
from citeloom.session import build_session
from citeloom.sources.corpus import Corpus

__all__ = ["Corpus", "Graph", "build_session"]
