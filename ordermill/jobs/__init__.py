"""Jobs that write to a warehouse. Each can be interrupted at any point without losing or duplicating rows."""
