-- The variables with their columns, normal values and plausible ranges.
SELECT itemname, column_name, normal::DOUBLE AS normal, low::DOUBLE AS low, high::DOUBLE AS high
FROM (VALUES
    ('glucose', 'glucose', 128, 33, 1200),
    ('Invasive BP Diastolic', 'invasive_bp_diastolic', 56, 0, 375),
    ('Invasive BP Systolic', 'invasive_bp_systolic', 118, 0, 375),
    ('O2 Saturation', 'o2_saturation', 98, 0, 100),
    ('Respiratory Rate', 'respiratory_rate', 19, 0, 100),
    ('Motor', 'motor', 6, 0, 6),
    ('Eyes', 'eyes', 4, 0, 5),
    ('MAP (mmHg)', 'map_mmhg', 77, 14, 330),
    ('Heart Rate', 'heart_rate', 86, 0, 350),
    ('GCS Total', 'gcs_total', 15, 2, 16),
    ('Verbal', 'verbal', 5, 1, 5),
    ('pH', 'ph', 7.4, 6.3, 10),
    ('FiO2', 'fio2', 0.21, 15, 110),
    ('Temperature (C)', 'temperature_c', 36, 26, 45)
) AS listed(itemname, column_name, normal, low, high)
