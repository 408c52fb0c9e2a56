"""Readers and writers: landed feed pages, the notice snapshot store, replies."""
