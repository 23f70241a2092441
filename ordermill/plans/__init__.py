"""Bronze, Silver and Gold layers as DataFrame transformations. Dates are handled as a column, never in a loop."""
