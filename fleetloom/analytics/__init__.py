"""Analyses of trips, vehicles, routes and the street network."""
