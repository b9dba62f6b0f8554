SELECT * FROM {load_validated_snapshots}
