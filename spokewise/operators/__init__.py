"""DataFrame-to-DataFrame operators. They are independent of storage paths and modify no tables."""
