"""Batch jobs that read and write a warehouse.

A job that takes a ``Warehouse`` leaves publishing to its caller, so several jobs can share one
release. ``loads.load`` executes and publishes complete runs itself.
"""
