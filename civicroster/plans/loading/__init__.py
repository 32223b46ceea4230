"""Jobs that persist feeds: basic, validated and resumable loads, merges and exports."""
