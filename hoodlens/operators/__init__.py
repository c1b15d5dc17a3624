"""DataFrame-to-DataFrame operators, grouped by the input they mainly work on."""
