"""Stateless column expressions. Everything here compiles to JVM code."""

from delaylab.functions.columns import *
