"""Jobs that apply the operators and write the results to a warehouse."""
