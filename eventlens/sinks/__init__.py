"""Writers to external stores: payload building as DataFrames plus delivery."""
