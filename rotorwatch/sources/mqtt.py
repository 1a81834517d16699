"""MQTT broker client. Requires version 2 of the ``paho-mqtt`` package on the executors."""

from importlib import import_module
from urllib.parse import urlsplit

PLAIN_PORT, TLS_PORT = 1883, 8883
TLS_SCHEMES = ("ssl", "mqtts")
SEND_TIMEOUT_SECONDS = 30


class MqttClient:
    """A connection to an MQTT broker at a URL such as ``tcp://host:1883`` or ``ssl://host``."""

    def __init__(self, broker_url: str, user: str = "", password: str = ""):
        paho = import_module("paho.mqtt.client")
        parsed_url = urlsplit(broker_url)
        use_tls = parsed_url.scheme in TLS_SCHEMES
        self.client = paho.Client(paho.CallbackAPIVersion.VERSION2)
        if user:
            self.client.username_pw_set(user, password)
        if use_tls:
            self.client.tls_set()
        self.client.connect(
            parsed_url.hostname,
            parsed_url.port or (TLS_PORT if use_tls else PLAIN_PORT),
        )
        self.client.loop_start()

    def publish(self, topic: str, payload: bytes, qos: int, retained: bool) -> None:
        """Publish a message and block until it is sent, raising ``TimeoutError`` on timeout."""
        message_info = self.client.publish(topic, payload, qos=qos, retain=retained)
        message_info.wait_for_publish(SEND_TIMEOUT_SECONDS)
        if not message_info.is_published():
            raise TimeoutError(topic)

    def close(self) -> None:
        """Disconnect from the broker and stop the network loop."""
        self.client.disconnect()
        self.client.loop_stop()
