"""The corpus build as one lazy graph (``corpus``) and one job per published table (``jobs``)."""
