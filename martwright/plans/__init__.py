"""The load jobs: extract, stage, version the dimensions and merge the facts."""
