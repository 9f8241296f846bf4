"""Read raw deliveries from JSON files or their archives as typed, validated rows."""
