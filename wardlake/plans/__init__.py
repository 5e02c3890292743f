"""Multi-step workflows that persist their state in the lake."""
