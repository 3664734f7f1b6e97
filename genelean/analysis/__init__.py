"""Analyses of dependency screens, implemented as DataFrame transformations."""
