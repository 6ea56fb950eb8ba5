-- uses: typed
SELECT driver_id FROM typed_drivers EXCEPT SELECT driver_id FROM typed_rides
